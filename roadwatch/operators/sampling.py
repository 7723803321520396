"""Hourly distinct vehicles and a sample of vehicles drawn in proportion to hourly traffic.

The draw is a seeded hash order: every (hour, car) gets a pseudo-random key from ``md5`` of the
seed, the hour and the plate, and the ``quota`` smallest keys of each hour are drawn.  That is a
uniform draw without replacement, fixed by the seed, and identical in any engine with ``md5``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.prepare import DETAIL_COLUMNS, VALID_CTE
from roadwatch.operators.traffic import approx_distinct


def _hour_keys(passages: DataFrame) -> DataFrame:
    return passages.select(F.to_date("action_time").alias("date"),
                           F.hour("action_time").alias("hour"), "car")


def hourly_distinct_cars(passages: DataFrame) -> DataFrame:
    """Distinct cars per (date, hour) of the rolled-over action time."""
    return _hour_keys(passages).groupBy("date", "hour").agg(F.countDistinct("car").alias("cars"))


def approx_hourly_distinct_cars(passages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct cars per (date, hour), from mergeable HLL sketches."""
    return _hour_keys(passages).groupBy("date", "hour").agg(approx_distinct("car", lg_k).alias("approx_cars"))


def sample_quotas(hourly: DataFrame, n: int = 50) -> DataFrame:
    """Cars to draw per hour: min(cars, floor(cars / day_total * (n div days))).

    ``hourly`` has one row per hour with traffic, so it is bounded by the time span (24 rows per
    day); the window over all of it runs on one partition of that small table.
    """
    every = Window.partitionBy(F.lit(1))
    per_date = Window.partitionBy("date")
    days = F.size(F.collect_set("date").over(every))
    with_totals = (hourly.withColumn("day_total", F.sum("cars").over(per_date).cast("bigint"))
                   .withColumn("per_day", F.floor(F.lit(int(n)) / days)))
    share = F.floor(F.col("cars").cast("double") / F.col("day_total").cast("double")
                    * F.col("per_day").cast("double"))
    return with_totals.select("date", "hour", "cars", "day_total",
                              F.least(F.col("cars"), share.cast("bigint")).alias("quota"))


def draw_key(seed) -> F.Column:
    """Seeded pseudo-random order key of an (hour, car) row."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.date_format("date", "yyyy-MM-dd"),
                             F.col("hour").cast("string"), F.col("car")))


def stratified_car_sample(passages: DataFrame, n: int = 50, seed: int = 0,
                          buckets: int = 64) -> DataFrame:
    """Exactly ``quota`` distinct cars per hour, drawn uniformly with a seed.

    The per-hour top-``quota`` is taken in two steps so that no hour lands in one task: first
    within (hour, bucket of the plate), then over the at most ``buckets * quota`` survivors.
    """
    hour_cars = _hour_keys(passages).distinct()
    quotas = sample_quotas(hour_cars.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("cars")), n)
    keyed = (hour_cars.join(quotas.where(F.col("quota") > 0).select("date", "hour", "quota"),
                            ["date", "hour"], "inner")
             .withColumn("k", draw_key(seed))
             .withColumn("bucket", F.pmod(F.xxhash64("car"), F.lit(int(buckets)))))
    local = Window.partitionBy("date", "hour", "bucket").orderBy("k", "car")
    survivors = keyed.withColumn("r", F.row_number().over(local)).where(F.col("r") <= F.col("quota"))
    final = Window.partitionBy("date", "hour").orderBy("k", "car")
    drawn = survivors.withColumn("r", F.row_number().over(final)).where(F.col("r") <= F.col("quota"))
    return drawn.select("car", "date", F.format_string("%s_%02d", F.date_format("date", "yyyy-MM-dd"),
                                                       F.col("hour")).alias("date_hour"))


def sampled_car_details(passages: DataFrame, sample: DataFrame) -> DataFrame:
    """Every passage of each sampled car, once, whatever hour it was drawn in."""
    cars = sample.select("car").distinct()
    return passages.join(cars, "car", "left_semi").select(*DETAIL_COLUMNS)


HOURLY_DISTINCT_CARS_SQL = f"""
WITH {VALID_CTE}
SELECT CAST(action_time AS DATE) AS date, CAST(hour(action_time) AS INTEGER) AS hour, count(DISTINCT car) AS cars
FROM valid GROUP BY ALL
"""

SAMPLE_QUOTAS_SQL = f"""
WITH h AS ({HOURLY_DISTINCT_CARS_SQL}),
t AS (SELECT *, sum(cars) OVER (PARTITION BY date) AS day_total,
             {{n}} // (SELECT count(DISTINCT date) FROM h) AS per_day FROM h)
SELECT date, hour, cars, day_total::BIGINT AS day_total,
       least(cars, CAST(floor(CAST(cars AS DOUBLE) / CAST(day_total AS DOUBLE) * CAST(per_day AS DOUBLE)) AS BIGINT)) AS quota
FROM t
"""
