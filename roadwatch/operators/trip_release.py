"""Trips for publication, in groups large enough that no single vehicle can be followed.

Trips are grouped as finely as ``LEVELS`` allows: by monitors and hour, else by areas and hour, else by
areas alone.  A group is published only if it holds trips of at least ``k`` different cars; its trips then
count at no coarser level, so that no two rows can be subtracted from each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.prepare import VALID_CTE
from roadwatch.operators.trajectories import car_trips

LEVELS = [("first_monitor", "last_monitor", "hour"), ("first_area", "last_area", "hour"), ("first_area", "last_area")]


def trip_ends(passages: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Trips counted by car, by the monitor and area of their ends, and by the hour of day they start in."""
    trips = car_trips(passages, ["monitor_id", "area_id"], max_gap, whole=False).select(
        "car", "first", "last", F.hour("start_time").alias("hour"))
    return trips.groupBy(
        "car", F.col("first.monitor_id").alias("first_monitor"), F.col("last.monitor_id").alias("last_monitor"),
        F.col("first.area_id").alias("first_area"), F.col("last.area_id").alias("last_area"), "hour").agg(F.count("*").alias("trips"))


def trip_release(trips: DataFrame, k: int = 10) -> DataFrame:
    """The groups of ``trip_ends`` that may be published, each with its level, trips and different cars."""
    published = []
    for level, keys in enumerate(LEVELS, 1):
        # Trips without an area belong to no group of areas.
        known = trips.dropna(subset=list(keys))
        groups = known.groupBy(*keys).agg(F.sum("trips").cast("bigint").alias("n"), F.countDistinct("car").alias("cars")).where(F.col("cars") >= int(k))
        hour = F.col("hour") if "hour" in keys else F.lit(None).cast("int")
        published.append(groups.select(F.lit(level).alias("level"), F.col(keys[0]).alias("origin"), F.col(keys[1]).alias("destination"),
                                       hour.alias("hour"), F.col("n").alias("trips"), "cars"))
        trips = known.join(groups.select(*keys), list(keys), "left_anti")
    return reduce(DataFrame.union, published)


OPEN_TRIP_RELEASE_SQL = f"""
WITH {VALID_CTE},
numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, action_time) > 1800 THEN 1 ELSE 0 END)
            OVER (PARTITION BY car ORDER BY action_time, passage_id ROWS UNBOUNDED PRECEDING) AS trip_no
  FROM (SELECT *, lag(action_time) OVER (PARTITION BY car ORDER BY action_time, passage_id) AS prev FROM valid) p),
trips AS (
  SELECT car, trip_no, hour(min(action_time))::INTEGER AS hour,
         arg_min(monitor_id, (action_time, passage_id)) AS m1, arg_max(monitor_id, (action_time, passage_id)) AS m2,
         arg_min_null(area_id, (action_time, passage_id)) AS a1, arg_max_null(area_id, (action_time, passage_id)) AS a2
  FROM numbered GROUP BY car, trip_no),
one AS (SELECT *, count(DISTINCT car) OVER (PARTITION BY m1, m2, hour) AS cars FROM trips),
two AS (SELECT * EXCLUDE (cars), count(DISTINCT car) OVER (PARTITION BY a1, a2, hour) AS cars
        FROM one WHERE cars < {{k}} AND a1 IS NOT NULL AND a2 IS NOT NULL),
three AS (SELECT * EXCLUDE (cars), count(DISTINCT car) OVER (PARTITION BY a1, a2) AS cars FROM two WHERE cars < {{k}})
SELECT 1 AS level, m1 AS origin, m2 AS destination, hour, count(*) AS trips, cars FROM one WHERE cars >= {{k}} GROUP BY ALL
UNION ALL SELECT 2, a1, a2, hour, count(*), cars FROM two WHERE cars >= {{k}} GROUP BY ALL
UNION ALL SELECT 3, a1, a2, NULL, count(*), cars FROM three WHERE cars >= {{k}} GROUP BY ALL
"""
