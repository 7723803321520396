"""Speed analyses: band counts, the fastest checkpoints and passages, quantiles and repeat speeders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.prepare import DETAIL_COLUMNS, VALID_CTE

# Speed bands in km/h: low [0,60), normal [60,90), medium [90,120), high 120 and above.
BAND_EDGES = {"low": (0, 60), "normal": (60, 90), "medium": (90, 120), "high": (120, None)}
BAND_ORDER = ["high", "medium", "normal", "low"]


def _in_band(lo, hi):
    cond = F.col("speed") >= lo
    return cond & (F.col("speed") < hi) if hi is not None else cond


def band_counts() -> list[Column]:
    """Passages in each speed band; NULL and negative speeds count in none."""
    return [F.count_if(F.coalesce(_in_band(lo, hi), F.lit(False))).alias(name) for name, (lo, hi) in BAND_EDGES.items()]


def speed_bands(passages: DataFrame) -> DataFrame:
    """Per monitor, passages in each speed band."""
    return passages.groupBy("monitor_id").agg(*band_counts())


def _band_order():
    return [F.desc(b) for b in BAND_ORDER] + [F.asc("monitor_id")]


def top_speeding_monitors(bands: DataFrame, n: int = 5) -> DataFrame:
    """The n monitors ranked on band counts from the highest band down, ties by monitor_id."""
    top = bands.orderBy(*_band_order()).limit(int(n))
    # At most n rows reach this window.
    return top.select("monitor_id", "low", "normal", "medium", "high",
                      F.row_number().over(Window.orderBy(*_band_order())).alias("rank"))


def fastest_passages(passages: DataFrame, monitors: DataFrame, k: int = 10) -> DataFrame:
    """The k fastest passages with a known speed at each given monitor, with rank 1 to k.

    ``monitors`` is a top-n list, so broadcasting it is bounded by n.  The per-monitor
    ``row_number`` filter becomes a group limit that keeps only k rows per monitor per task
    before the shuffle.
    """
    chosen = passages.join(F.broadcast(monitors.select("monitor_id")), "monitor_id", "left_semi")
    w = Window.partitionBy("monitor_id").orderBy(F.desc("speed"), F.asc("passage_id"))
    return (chosen.where(F.col("speed").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= int(k))
            .select(*DETAIL_COLUMNS, "rank"))


def monitor_speed_quantiles(passages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 85th and 95th percentile speed per monitor, from observed values.

    ``percentile_approx`` keeps a bounded sketch per monitor, merged across partitions, with a
    rank error of at most n / accuracy.
    """
    speeds = passages.where(F.col("speed") >= 0)
    q = F.percentile_approx("speed", [0.5, 0.85, 0.95], accuracy)
    return (speeds.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("monitor_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p85"),
                    F.col("q")[2].alias("p95")))


def repeat_speeders(passages: DataFrame, threshold: int = 120, min_count: int = 3) -> DataFrame:
    """Cars with at least ``min_count`` passages at or above ``threshold``."""
    fast = passages.where(F.col("speed") >= threshold)
    return (fast.groupBy("car").agg(
        F.count(F.lit(1)).alias("fast_passages"), F.max("speed").alias("max_speed"),
        F.countDistinct("monitor_id").alias("monitors"),
        F.min("action_time").alias("first_fast"), F.max("action_time").alias("last_fast"))
        .where(F.col("fast_passages") >= min_count))


def road_speed_profile(passages: DataFrame, slow_below: int = 20) -> DataFrame:
    """Per road and hour of day: passages, mean and top speed, and the share below ``slow_below``."""
    rows = passages.where(F.col("road_id").isNotNull() & (F.col("speed") >= 0))
    return rows.groupBy("road_id", F.hour("action_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("passages"), F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.avg(F.when(F.col("speed") < slow_below, 1.0).otherwise(0.0)).alias("slow_share"))


SPEED_BANDS_SQL = f"""
WITH {VALID_CTE}
SELECT monitor_id,
       count(*) FILTER (WHERE speed >= 0 AND speed < 60) AS low,
       count(*) FILTER (WHERE speed >= 60 AND speed < 90) AS normal,
       count(*) FILTER (WHERE speed >= 90 AND speed < 120) AS medium,
       count(*) FILTER (WHERE speed >= 120) AS high
FROM valid GROUP BY monitor_id
"""

TOP_SPEEDING_MONITORS_SQL = f"""
SELECT monitor_id, low, normal, medium, high, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY high DESC, medium DESC, normal DESC, low DESC, monitor_id) AS INTEGER) AS rank
  FROM ({SPEED_BANDS_SQL}) b) t
WHERE rank <= {{n}}
"""

REPEAT_SPEEDERS_SQL = f"""
WITH {VALID_CTE}
SELECT car, count(*) AS fast_passages, max(speed) AS max_speed, count(DISTINCT monitor_id) AS monitors,
       min(action_time) AS first_fast, max(action_time) AS last_fast
FROM valid WHERE speed >= 120 GROUP BY car HAVING count(*) >= 3
"""

ROAD_SPEED_PROFILE_SQL = f"""
WITH {VALID_CTE}
SELECT road_id, CAST(hour(action_time) AS INTEGER) AS hour, count(*) AS passages, avg(speed) AS avg_speed,
       max(speed) AS max_speed, avg(CASE WHEN speed < 20 THEN 1.0 ELSE 0.0 END) AS slow_share
FROM valid WHERE road_id IS NOT NULL AND speed >= 0 GROUP BY ALL
"""
