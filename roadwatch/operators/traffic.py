"""Traffic volume reports: per checkpoint, area, hour, province and vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.prepare import VALID_CTE


def daily_monitor_traffic(passages: DataFrame, fast_from: int = 120) -> DataFrame:
    """Per (date, monitor): passages, distinct cars, mean known speed and fast passages."""
    known = F.when(F.col("speed") >= 0, F.col("speed"))
    return passages.groupBy("date", "monitor_id").agg(
        F.count(F.lit(1)).alias("passages"), F.countDistinct("car").alias("cars"),
        F.avg(known).alias("avg_speed"), F.count_if(F.col("speed") >= fast_from).alias("fast_passages"))


def day_count(passages: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """One row ``days``: days from start to end inclusive, open ends taken from the data."""
    lo = F.lit(start_date).cast("date") if start_date is not None else F.min("date")
    hi = F.lit(end_date).cast("date") if end_date is not None else F.max("date")
    return passages.agg((F.datediff(hi, lo) + 1).alias("days"))


def hourly_monitor_flow(passages: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per (monitor, hour of day): passages over the range and their mean per day."""
    counts = passages.groupBy("monitor_id", F.hour("action_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("passages"))
    one = F.lit(1).alias("one")
    days = day_count(passages, start_date, end_date).select("days", one)
    # ``days`` is a single row, so the join is a broadcast of one row on a constant key.
    return (counts.select("*", one).join(F.broadcast(days), "one")
            .select("monitor_id", "hour", "passages", (F.col("passages") / F.col("days")).alias("per_day")))


def area_daily_flow(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Per (date, area_id): passages and distinct cars, with the area name when it is known."""
    counts = passages.groupBy("date", "area_id").agg(
        F.count(F.lit(1)).alias("passages"), F.countDistinct("car").alias("cars"))
    return (counts.join(areas.select("area_id", "area_name"), "area_id", "left")
            .select("date", "area_id", "area_name", "passages", "cars"))


def plate_province_flow(passages: DataFrame) -> DataFrame:
    """Per (date, province): passages and distinct cars; the province is the plate's first character."""
    return passages.groupBy("date", F.substring("car", 1, 1).alias("province")).agg(
        F.count(F.lit(1)).alias("passages"), F.countDistinct("car").alias("cars"))


def car_presence_summary(passages: DataFrame) -> DataFrame:
    """Per car: first and last seen, active days, passages and distinct monitors."""
    return passages.groupBy("car").agg(
        F.min("action_time").alias("first_seen"), F.max("action_time").alias("last_seen"),
        F.countDistinct(F.to_date("action_time")).alias("active_days"),
        F.count(F.lit(1)).alias("passages"), F.countDistinct("monitor_id").alias("monitors"))


def most_frequent_cars(passages: DataFrame, k: int = 20) -> DataFrame:
    """The k cars with most passages, ties by plate in code-point order, with rank 1 to k."""
    counts = passages.groupBy("car").agg(F.count(F.lit(1)).alias("passages"))
    # Spark orders strings by UTF-8 bytes, which is code-point order.
    top = counts.orderBy(F.desc("passages"), F.asc("car")).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(F.desc("passages"), F.asc("car"))).alias("rank"),
                      "car", "passages")


def late_arrival_report(passages: DataFrame, late_after: int = 600) -> DataFrame:
    """Per (date, monitor): passages, those received more than ``late_after`` seconds late, worst delay."""
    delay = F.timestamp_diff("SECOND", F.col("action_time"), F.col("received_at"))
    return passages.withColumn("delay", delay).groupBy("date", "monitor_id").agg(
        F.count(F.lit(1)).alias("passages"), F.count_if(F.col("delay") > late_after).alias("late_passages"),
        F.max("delay").alias("max_delay_seconds"))


def approx_distinct(col: str, lg_k: int = 14) -> F.Column:
    """Approximate distinct count as a whole-number double.

    A DataSketches HLL sketch with 2^lg_k registers (about 0.8% standard error at the default);
    it counts small sets exactly and merges across partitions, so the shuffle carries sketches.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_cars_monitor_day(passages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per (date, monitor): exact passages and approximate distinct cars."""
    return passages.groupBy("date", "monitor_id").agg(
        F.count(F.lit(1)).alias("passages"), approx_distinct("car", lg_k).alias("approx_cars"))


DAILY_MONITOR_TRAFFIC_SQL = f"""
WITH {VALID_CTE}
SELECT date, monitor_id, count(*) AS passages, count(DISTINCT car) AS cars,
       avg(speed) FILTER (WHERE speed >= 0) AS avg_speed, count(*) FILTER (WHERE speed >= 120) AS fast_passages
FROM valid GROUP BY ALL
"""

HOURLY_MONITOR_FLOW_SQL = f"""
WITH {VALID_CTE}
SELECT monitor_id, CAST(hour(action_time) AS INTEGER) AS hour, count(*) AS passages,
       count(*) / (SELECT date_diff('day', min(date), max(date)) + 1 FROM valid) AS per_day
FROM valid GROUP BY ALL
"""

AREA_DAILY_FLOW_SQL = f"""
WITH {VALID_CTE}
SELECT v.date, v.area_id, a.area_name, count(*) AS passages, count(DISTINCT v.car) AS cars
FROM valid v LEFT JOIN area_info a ON v.area_id = a.area_id GROUP BY ALL
"""

PLATE_PROVINCE_FLOW_SQL = f"""
WITH {VALID_CTE}
SELECT date, substr(car, 1, 1) AS province, count(*) AS passages, count(DISTINCT car) AS cars
FROM valid GROUP BY ALL
"""

CAR_PRESENCE_SUMMARY_SQL = f"""
WITH {VALID_CTE}
SELECT car, min(action_time) AS first_seen, max(action_time) AS last_seen,
       count(DISTINCT CAST(action_time AS DATE)) AS active_days, count(*) AS passages,
       count(DISTINCT monitor_id) AS monitors
FROM valid GROUP BY car
"""

MOST_FREQUENT_CARS_SQL = f"""
WITH {VALID_CTE}
SELECT rank, car, passages FROM (
  SELECT car, count(*) AS passages,
         CAST(row_number() OVER (ORDER BY count(*) DESC, car) AS INTEGER) AS rank
  FROM valid GROUP BY car) t
WHERE rank <= 20
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {VALID_CTE}
SELECT date, monitor_id, count(*) AS passages,
       count(*) FILTER (WHERE delay > 600) AS late_passages, max(delay) AS max_delay_seconds
FROM (SELECT *, CAST(trunc((epoch_us(received_at) - epoch_us(action_time)) / 1e6) AS BIGINT) AS delay FROM valid) v
GROUP BY ALL
"""
