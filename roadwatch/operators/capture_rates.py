"""How many of the vehicles that pass a monitor it captures, judged by the monitors before and after it.

Where the road network leads from A to C only through B, a car seen at A and then at C has passed B.  If B has
no passage in between, it missed the car.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.prepare import VALID_CTE
from roadwatch.operators.sequences import with_previous


def monitors_between(links: DataFrame) -> DataFrame:
    """``(before, monitor_id, after)``: the only monitor between two that no link joins directly."""
    edges = links.where("from_monitor <> to_monitor").select("from_monitor", "to_monitor").distinct()
    ways = (edges.select(F.col("from_monitor").alias("before"), F.col("to_monitor").alias("monitor_id"))
            .join(edges.select(F.col("from_monitor").alias("monitor_id"), F.col("to_monitor").alias("after")), "monitor_id")
            .where("before <> after"))
    single = ways.groupBy("before", "after").agg(F.count("*").alias("ways"), F.min("monitor_id").alias("monitor_id")).where("ways = 1")
    direct = edges.toDF("before", "after")
    return single.join(direct, ["before", "after"], "left_anti").select("before", "monitor_id", "after")


def monitor_capture_rates(passages: DataFrame, links: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Per monitor: cars it captured and cars it missed on their way between its neighbours.

    ``passages`` are free of double captures, which would stand between a monitor and the next.  The
    neighbours must be passed at most ``max_gap`` seconds apart.
    """
    prev = with_previous(passages, ["car"], ["monitor_id", "action_time"], 2, reach=max_gap)

    def way(steps: int, seen_at):
        gap = F.timestamp_diff("SECOND", F.col(f"prev{steps}_action_time"), F.col("action_time"))
        return F.when(gap <= int(max_gap), F.struct(
            F.col(f"prev{steps}_monitor_id").alias("before"), seen_at.alias("seen_at"), F.col("monitor_id").alias("after")))

    ways = prev.select(F.explode(F.array_compact(F.array(way(2, F.col("prev1_monitor_id")), way(1, F.lit(None).cast("string"))))).alias("way"))
    # Counting equal ways first leaves as many rows to join as the road network has short ways.
    driven = ways.groupBy("way.before", "way.seen_at", "way.after").count()
    judged = driven.join(monitors_between(links), ["before", "after"]).where("seen_at IS NULL OR seen_at = monitor_id")
    count = {name: F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0)).cast("bigint").alias(name)
             for name, which in (("captured", F.col("seen_at").isNotNull()), ("missed", F.col("seen_at").isNull()))}
    return (judged.groupBy("monitor_id").agg(*count.values())
            .withColumn("capture_rate", F.col("captured") / (F.col("captured") + F.col("missed"))))


MONITOR_CAPTURE_RATES_SQL = f"""
WITH {VALID_CTE},
single AS (
  SELECT * FROM (SELECT *, lag(action_time) OVER (PARTITION BY car, monitor_id ORDER BY action_time, passage_id) AS prev FROM valid) s
  WHERE prev IS NULL OR date_diff('second', prev, action_time) > 1),
steps AS (
  SELECT monitor_id AS c, lag(monitor_id) OVER w AS b, lag(monitor_id, 2) OVER w AS a,
         date_diff('second', lag(action_time) OVER w, action_time) AS from_b, date_diff('second', lag(action_time, 2) OVER w, action_time) AS from_a
  FROM single WINDOW w AS (PARTITION BY car ORDER BY action_time, passage_id)),
edges AS (SELECT DISTINCT from_monitor AS f, to_monitor AS t FROM road_link WHERE from_monitor <> to_monitor),
between_ AS (
  SELECT x.f AS a, y.t AS c, min(x.t) AS b FROM edges x JOIN edges y ON x.t = y.f
  WHERE x.f <> y.t AND NOT EXISTS (SELECT 1 FROM edges d WHERE d.f = x.f AND d.t = y.t) GROUP BY ALL HAVING count(*) = 1),
seen AS (
  SELECT m.b, 1 AS captured, 0 AS missed FROM steps s JOIN between_ m ON s.a = m.a AND s.b = m.b AND s.c = m.c WHERE from_a <= 1800
  UNION ALL SELECT m.b, 0, 1 FROM steps s JOIN between_ m ON s.b = m.a AND s.c = m.c WHERE from_b <= 1800)
SELECT b AS monitor_id, sum(captured)::BIGINT AS captured, sum(missed)::BIGINT AS missed, sum(captured) / count(*) AS capture_rate
FROM seen GROUP BY b
"""
