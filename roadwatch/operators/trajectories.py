"""Vehicle sequences: tracks, gaps between passages, trips, transitions and suspicious jumps.

A car's passages are ordered by ``action_time`` then ``passage_id``.  Tracks are assembled in
two levels, per (car, day) and then per car from the day segments, so no single aggregation
buffer holds a car's whole history.  Looking back along a car's order uses
``sequences.with_previous``, which windows per (car, day) and carries the boundary rows over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.prepare import VALID_CTE
from roadwatch.operators.sequences import with_previous

ORDER = ["action_time", "passage_id"]


def _ordered_ids(col: str):
    entries = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ORDER], F.col(col).alias("v"))))
    return F.transform(entries, lambda e: e["v"])


def car_trajectories(passages: DataFrame, sep: str = ",") -> DataFrame:
    """Per car: its monitors in time order joined by ``sep``, the date of its last passage, passages."""
    last_key = F.struct(*[F.col(c) for c in ORDER])
    days = passages.groupBy("car", F.to_date("action_time").alias("day")).agg(
        F.array_join(_ordered_ids("monitor_id"), sep).alias("segment"),
        F.count(F.lit(1)).alias("n"),
        F.max_by("date", last_key).alias("last_date"),
        F.max(last_key).alias("last_key"))
    segments = F.array_sort(F.collect_list(F.struct("day", "segment")))
    return days.groupBy("car").agg(
        F.array_join(F.transform(segments, lambda s: s["segment"]), sep).alias("track"),
        F.max_by("last_date", "last_key").alias("date"),
        F.sum("n").cast("bigint").alias("passages"),
    ).select("car", "date", "track", "passages")


def cohort_passages(passages: DataFrame, monitor_id: str) -> DataFrame:
    """All passages of the cars seen at least once at ``monitor_id``, earlier ones included.

    The cohort grows with the data, so it is joined without a broadcast hint; adaptive execution
    broadcasts it only when its measured size is small.
    """
    cohort = passages.where(F.col("monitor_id") == monitor_id).select("car").distinct()
    return passages.join(cohort, "car", "left_semi")


def cohort_trajectories(passages: DataFrame, monitor_id: str = "0001", sep: str = "->") -> DataFrame:
    """Per cohort car, its full time-ordered monitor track joined by ``sep``."""
    return car_trajectories(cohort_passages(passages, monitor_id), sep).select("car", "track")


def passage_gaps(passages: DataFrame, lies_together: bool = False) -> DataFrame:
    """Each passage with the car's previous monitor, the seconds since it and whether time moved on.

    ``lies_together`` says that the passages are stored by car, as in the clean store.
    """
    prev = with_previous(passages, ["car"], ["monitor_id", "action_time"], 1, lies_together=lies_together)
    return prev.select(
        "passage_id", "car", "monitor_id", "action_time",
        F.col("prev1_monitor_id").alias("prev_monitor_id"),
        F.timestamp_diff("SECOND", F.col("prev1_action_time"), F.col("action_time")).alias("gap_seconds"),
        (F.col("action_time") > F.col("prev1_action_time")).alias("is_after_prev"))


def monitor_transition_counts(passages: DataFrame, max_gap: int = 1800, lies_together: bool = False) -> DataFrame:
    """Direct moves from one monitor to the next within ``max_gap`` seconds: the road graph."""
    moves = passage_gaps(passages, lies_together).where(F.col("gap_seconds") <= max_gap)
    return moves.groupBy(F.col("prev_monitor_id").alias("from_monitor"), F.col("monitor_id").alias("to_monitor")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("car").alias("cars"),
        F.avg("gap_seconds").alias("avg_gap_seconds"))


def frequent_monitor_triples(passages: DataFrame, k: int = 20, max_gap: int = 1800) -> DataFrame:
    """The k most travelled three-monitor sequences within ``max_gap`` per step, with rank."""
    prev = with_previous(passages, ["car"], ["monitor_id", "action_time"], 2)
    seq = prev.select(
        "car", F.col("prev2_monitor_id").alias("a"), F.col("prev1_monitor_id").alias("b"), F.col("monitor_id").alias("c"),
        F.timestamp_diff("SECOND", F.col("prev2_action_time"), F.col("prev1_action_time")).alias("g1"),
        F.timestamp_diff("SECOND", F.col("prev1_action_time"), F.col("action_time")).alias("g2"))
    routes = (seq.where((F.col("g1") <= max_gap) & (F.col("g2") <= max_gap))
              .groupBy(F.concat_ws(",", "a", "b", "c").alias("route"))
              .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("car").alias("cars")))
    order = [F.desc("occurrences"), F.asc("route")]
    top = routes.orderBy(*order).limit(int(k))
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "route", "occurrences", "cars")


def car_trips(passages: DataFrame, ends: list[str], max_gap: int = 1800, whole: bool = True) -> DataFrame:
    """One row per trip; a new one starts at a car's first passage and after pauses of more than ``max_gap`` seconds.

    ``first`` and ``last`` hold the columns ``ends`` of the trip's first and last passage, ``path`` the first of these
    columns at all of its passages.  Passages are read once and put together within each car's day; what is left, about one
    row per trip, is joined across midnight.  Copies of a passage count once.

    Where only the ends of trips matter, ``whole=False`` leaves out ``passages`` and ``path``; all passages on the way are
    then dropped before anything is put together.
    """
    rows = passages.withColumn("day", F.to_date("action_time"))
    in_day = Window.partitionBy("car", "day").orderBy(*ORDER)
    pause = F.timestamp_diff("SECOND", F.lag("action_time").over(in_day), F.col("action_time"))
    if whole:
        needed = F.coalesce(F.lag("passage_id").over(in_day) != F.col("passage_id"), F.lit(True))
    else:
        next_pause = F.timestamp_diff("SECOND", F.col("action_time"), F.lead("action_time").over(in_day))
        needed = F.coalesce(pause > int(max_gap), F.lit(True)) | F.coalesce(next_pause > int(max_gap), F.lit(True))
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key, end = F.struct(*[F.col(c) for c in ORDER]), F.struct(*ends)
    of_all = [F.count(F.lit(1)).alias("n"), _ordered_ids(ends[0]).alias("path")] if whole else []
    parts = (rows.select("*", F.when(pause > int(max_gap), 1).otherwise(0).alias("paused"), needed.alias("needed"))
             .withColumn("part", F.sum("paused").over(so_far)).where("needed")
             .groupBy("car", "day", "part").agg(
                 F.min("action_time").alias("began"), F.max("action_time").alias("ended"),
                 F.min_by(end, key).alias("first"), F.max_by(end, key).alias("last"), *of_all))
    by_car = Window.partitionBy("car").orderBy("day", "part")
    pause = F.timestamp_diff("SECOND", F.lag("ended").over(by_car), F.col("began"))
    so_far = by_car.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.when(pause <= int(max_gap), 0).otherwise(1)
    segments = F.sort_array(F.collect_list(F.struct("day", "part", "path"))) if whole else None
    of_all = [F.sum("n").alias("passages"), F.flatten(segments["path"]).alias("path")] if whole else []
    return (parts.withColumn("starts", starts).withColumn("trip_no", F.sum("starts").over(so_far).cast("int"))
            .groupBy("car", "trip_no").agg(
                F.min("began").alias("start_time"), F.max("ended").alias("end_time"),
                F.min_by("first", F.struct("day", "part")).alias("first"), F.max_by("last", F.struct("day", "part")).alias("last"),
                *of_all))


def car_trip_segments(passages: DataFrame, max_gap: int = 1800) -> DataFrame:
    """One row per trip: start, end, passages, first and last monitor and all monitors in order."""
    return car_trips(passages, ["monitor_id"], max_gap).select(
        "car", "trip_no", "start_time", "end_time", "passages", F.col("first.monitor_id").alias("first_monitor"),
        F.col("last.monitor_id").alias("last_monitor"), F.col("path").alias("monitors"))


def area_od_matrix(passages: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Trips counted by the area of their first and of their last passage."""
    trips = car_trips(passages, ["area_id"], max_gap, whole=False).select(
        "car", F.col("first.area_id").alias("origin_area"), F.col("last.area_id").alias("destination_area"),
        F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time")).alias("duration"))
    return (trips.where(F.col("origin_area").isNotNull() & F.col("destination_area").isNotNull())
            .groupBy("origin_area", "destination_area").agg(
                F.count(F.lit(1)).alias("trips"), F.countDistinct("car").alias("cars"),
                F.avg("duration").alias("avg_duration_seconds")))


def plate_clone_suspects(passages: DataFrame, min_gap: int = 60) -> DataFrame:
    """Consecutive passages of a plate in two different areas less than ``min_gap`` seconds apart."""
    prev = with_previous(passages, ["car"], ["passage_id", "area_id", "action_time"], 1)
    pairs = prev.select(
        "car", F.col("prev1_passage_id").alias("passage_id_1"), F.col("passage_id").alias("passage_id_2"),
        F.col("prev1_area_id").alias("area_1"), F.col("area_id").alias("area_2"),
        F.timestamp_diff("SECOND", F.col("prev1_action_time"), F.col("action_time")).alias("gap_seconds"))
    return pairs.where(F.col("area_1").isNotNull() & F.col("area_2").isNotNull()
                       & (F.col("area_1") != F.col("area_2")) & (F.col("gap_seconds") < min_gap))


def camera_silence_periods(passages: DataFrame, min_silence: int = 21600) -> DataFrame:
    """Gaps longer than ``min_silence`` seconds between consecutive passages of one camera."""
    prev = with_previous(passages, ["monitor_id", "camera_id"], ["action_time"], 1)
    gaps = prev.select("monitor_id", "camera_id", F.col("prev1_action_time").alias("silent_from"),
                       F.col("action_time").alias("silent_to"))
    return (gaps.withColumn("seconds", F.timestamp_diff("SECOND", F.col("silent_from"), F.col("silent_to")))
            .where(F.col("seconds") > min_silence))


CAR_TRAJECTORIES_SQL = f"""
WITH {VALID_CTE}
SELECT car, arg_max(date, (action_time, passage_id)) AS date,
       string_agg(monitor_id, ',' ORDER BY action_time, passage_id) AS track, count(*) AS passages
FROM valid GROUP BY car
"""

COHORT_TRACK_SQL = f"""
WITH {VALID_CTE}
SELECT car, string_agg(monitor_id, '->' ORDER BY action_time, passage_id) AS track
FROM valid WHERE car IN (SELECT car FROM valid WHERE monitor_id = '{{monitor}}') GROUP BY car
"""

_GAPS = f"""
WITH {VALID_CTE},
g AS (SELECT passage_id, car, monitor_id, action_time, area_id,
             lag(monitor_id) OVER w AS prev_monitor_id, lag(action_time) OVER w AS prev_time,
             lag(passage_id) OVER w AS prev_passage_id, lag(area_id) OVER w AS prev_area_id
      FROM valid WINDOW w AS (PARTITION BY car ORDER BY action_time, passage_id))"""

PASSAGE_GAPS_SQL = f"""{_GAPS}
SELECT passage_id, car, monitor_id, action_time, prev_monitor_id,
       date_diff('second', prev_time, action_time) AS gap_seconds, action_time > prev_time AS is_after_prev
FROM g
"""

MONITOR_TRANSITION_COUNTS_SQL = f"""{_GAPS}
SELECT prev_monitor_id AS from_monitor, monitor_id AS to_monitor, count(*) AS transitions,
       count(DISTINCT car) AS cars, avg(date_diff('second', prev_time, action_time)) AS avg_gap_seconds
FROM g WHERE date_diff('second', prev_time, action_time) <= 1800 GROUP BY ALL
"""

FREQUENT_MONITOR_TRIPLES_SQL = f"""
WITH {VALID_CTE},
s AS (SELECT car, lag(monitor_id, 2) OVER w AS a, lag(monitor_id, 1) OVER w AS b, monitor_id AS c,
             date_diff('second', lag(action_time, 2) OVER w, lag(action_time, 1) OVER w) AS g1,
             date_diff('second', lag(action_time, 1) OVER w, action_time) AS g2
      FROM valid WINDOW w AS (PARTITION BY car ORDER BY action_time, passage_id)),
r AS (SELECT a || ',' || b || ',' || c AS route, count(*) AS occurrences, count(DISTINCT car) AS cars
      FROM s WHERE g1 <= 1800 AND g2 <= 1800 GROUP BY 1)
SELECT rank, route, occurrences, cars FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY occurrences DESC, route) AS INTEGER) AS rank FROM r) t
WHERE rank <= 20
"""

_TRIPS = f"""
WITH {VALID_CTE},
t AS (SELECT *, CAST(sum(CASE WHEN prev IS NULL OR date_diff('second', prev, action_time) > 1800 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY car ORDER BY action_time, passage_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS trip_no
      FROM (SELECT *, lag(action_time) OVER (PARTITION BY car ORDER BY action_time, passage_id) AS prev FROM valid) x)"""

CAR_TRIP_SEGMENTS_SQL = f"""{_TRIPS}
SELECT car, trip_no, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS passages,
       arg_min(monitor_id, (action_time, passage_id)) AS first_monitor,
       arg_max(monitor_id, (action_time, passage_id)) AS last_monitor,
       list(monitor_id ORDER BY action_time, passage_id) AS monitors
FROM t GROUP BY car, trip_no
"""

AREA_OD_MATRIX_SQL = f"""{_TRIPS},
trips AS (SELECT car, trip_no, arg_min_null(area_id, (action_time, passage_id)) AS o,
                 arg_max_null(area_id, (action_time, passage_id)) AS d,
                 date_diff('second', min(action_time), max(action_time)) AS duration
          FROM t GROUP BY car, trip_no)
SELECT o AS origin_area, d AS destination_area, count(*) AS trips, count(DISTINCT car) AS cars,
       avg(duration) AS avg_duration_seconds
FROM trips WHERE o IS NOT NULL AND d IS NOT NULL GROUP BY ALL
"""

PLATE_CLONE_SUSPECTS_SQL = f"""{_GAPS}
SELECT car, prev_passage_id AS passage_id_1, passage_id AS passage_id_2, prev_area_id AS area_1, area_id AS area_2,
       date_diff('second', prev_time, action_time) AS gap_seconds
FROM g WHERE prev_area_id IS NOT NULL AND area_id IS NOT NULL AND prev_area_id <> area_id
  AND date_diff('second', prev_time, action_time) < 60
"""

CAMERA_SILENCE_PERIODS_SQL = f"""
WITH {VALID_CTE}
SELECT monitor_id, camera_id, silent_from, silent_to, date_diff('second', silent_from, silent_to) AS seconds FROM (
  SELECT monitor_id, camera_id, action_time AS silent_to,
         lag(action_time) OVER (PARTITION BY monitor_id, camera_id ORDER BY action_time, passage_id) AS silent_from
  FROM valid) s
WHERE date_diff('second', silent_from, silent_to) > 21600
"""
