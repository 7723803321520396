"""Posted speed limits: how often they are ignored, and average speeds over road sections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.prepare import VALID_CTE
from roadwatch.operators.sequences import with_previous


def known_limits(limits: DataFrame) -> DataFrame:
    """Roads with a positive limit."""
    return limits.where("limit_kmh > 0").select("road_id", "limit_kmh")


def speed_limit_compliance(passages: DataFrame, limits: DataFrame) -> DataFrame:
    """Per road and hour of day: passages with a known speed, and the share of them above the limit."""
    speeds = passages.where("speed >= 0").select("road_id", F.hour("action_time").alias("hour"), "speed")
    # Counting per speed first leaves a few hundred rows per road and hour to join.
    counted = speeds.groupBy("road_id", "hour", "speed").count().join(known_limits(limits), "road_id")
    above = F.sum(F.when(F.col("speed") > F.col("limit_kmh"), F.col("count")).otherwise(0))
    return (counted.groupBy("road_id", "hour", "limit_kmh").agg(F.sum("count").alias("passages"), above.alias("above_limit"))
            .withColumn("above_share", F.col("above_limit") / F.col("passages")))


def section_speeds(passages: DataFrame, links: DataFrame, limits: DataFrame) -> DataFrame:
    """Mean speed of each car between two consecutive monitors of one road that a link joins.

    ``avg_speed`` is null where no time passed.  The shortest known length of the links counts.
    """
    lengths = (links.where("length_m > 0").groupBy(F.col("from_monitor").alias("from_monitor"), "to_monitor")
               .agg(F.min("length_m").alias("length_m")))
    steps = with_previous(passages, ["car"], ["passage_id", "monitor_id", "action_time", "road_id"], 1).where(
        "prev1_monitor_id <> monitor_id AND prev1_road_id = road_id")
    gap = F.timestamp_diff("SECOND", F.col("prev1_action_time"), F.col("action_time"))
    sections = steps.select(
        "car", "road_id", F.col("prev1_passage_id").alias("passage_id_1"), F.col("passage_id").alias("passage_id_2"),
        F.col("prev1_monitor_id").alias("from_monitor"), F.col("monitor_id").alias("to_monitor"), gap.alias("gap_seconds"))
    speed = F.when(F.col("gap_seconds") > 0, 3.6 * F.col("length_m") / F.col("gap_seconds"))
    return (sections.join(lengths, ["from_monitor", "to_monitor"]).join(known_limits(limits), "road_id")
            .select("car", "road_id", "passage_id_1", "passage_id_2", "from_monitor", "to_monitor", "length_m",
                    "gap_seconds", speed.alias("avg_speed"), "limit_kmh"))


SPEED_LIMIT_COMPLIANCE_SQL = f"""
WITH {VALID_CTE}
SELECT v.road_id, CAST(hour(v.action_time) AS INTEGER) AS hour, l.limit_kmh, count(*) AS passages,
       count(*) FILTER (v.speed > l.limit_kmh) AS above_limit, count(*) FILTER (v.speed > l.limit_kmh) / count(*) AS above_share
FROM valid v JOIN road_speed_limit l ON v.road_id = l.road_id
WHERE v.speed >= 0 AND l.limit_kmh > 0 GROUP BY ALL
"""

SECTION_VIOLATIONS_SQL = f"""
WITH {VALID_CTE},
steps AS (
  SELECT car, road_id, passage_id AS passage_id_2, monitor_id AS to_monitor, action_time,
         lag(passage_id) OVER w AS passage_id_1, lag(monitor_id) OVER w AS from_monitor, lag(road_id) OVER w AS road_before,
         date_diff('second', lag(action_time) OVER w, action_time) AS gap_seconds
  FROM valid WINDOW w AS (PARTITION BY car ORDER BY action_time, passage_id)),
lengths AS (SELECT from_monitor, to_monitor, min(length_m) AS length_m FROM road_link WHERE length_m > 0 GROUP BY ALL)
SELECT s.car, s.road_id, s.passage_id_1, s.passage_id_2, s.from_monitor, s.to_monitor, e.length_m, s.gap_seconds,
       3.6::DOUBLE * e.length_m / s.gap_seconds AS avg_speed, l.limit_kmh
FROM steps s JOIN lengths e USING (from_monitor, to_monitor) JOIN road_speed_limit l ON s.road_id = l.road_id
WHERE s.from_monitor <> s.to_monitor AND s.road_before = s.road_id AND l.limit_kmh > 0 AND s.gap_seconds > 0
  AND 3.6::DOUBLE * e.length_m / s.gap_seconds > l.limit_kmh AND 3.6::DOUBLE * e.length_m / s.gap_seconds <= 250
"""
