"""Daily partial results per monitor, kept current as passages arrive, from which any date range is answered.

A load is the raw passages that reached the feed on one day.  ``add_load`` cleans it and stores, for every
date and monitor that it has passages of, counts that can be added up, the cameras that reported and a
sketch of the plates.  They lie under their date and their load, so late passages of earlier dates never
rewrite what other loads stored, and a load that is delivered again, whole or after an interruption, replaces
exactly its own partial results.

``monitor_traffic`` merges the partial results of a range's dates; no passage is read again.  A car seen on
several days counts once, since sketches of days merge into the sketch of their union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import prepare as P
from roadwatch.operators import speed as S

SKETCH_SIZE = 14  # 2^14 registers: about 0.8 % standard error, and exact for small sets
PARTIAL_SCHEMA = ("monitor_id string, passages bigint, low bigint, normal bigint, medium bigint, high bigint, cameras array<string>, "
                  "cars binary, date date, load date")


def partial_results(passages: DataFrame) -> DataFrame:
    """Per date and monitor, results that merge with those of other passages."""
    return passages.groupBy("date", "monitor_id").agg(
        F.count("*").alias("passages"), *S.band_counts(), F.collect_set("camera_id").alias("cameras"),
        F.hll_sketch_agg("car", SKETCH_SIZE).alias("cars"))


def add_load(raw: DataFrame, load_day, root: str) -> None:
    """Store the partial results of the raw passages that arrived on ``load_day``."""
    arrived = raw.where(F.to_date("received_at") == F.lit(str(load_day)).cast("date"))
    partial = partial_results(P.valid_passages(arrived)).withColumn("load", F.lit(str(load_day)).cast("date"))
    (partial.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "load").parquet(root))


def merged(partial: DataFrame, keys: list[str]) -> DataFrame:
    """Partial results joined to one row for each of ``keys``."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("passages", *S.BAND_EDGES)]
    return partial.groupBy(*keys).agg(*sums, F.array_distinct(F.flatten(F.collect_set("cameras"))).alias("cameras"), F.hll_union_agg("cars").alias("cars"))


def monitor_traffic(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    """Per monitor with passages in the range: passages, reporting cameras, speed bands and about how many different cars."""
    stored = P.in_range(spark.read.schema(PARTIAL_SCHEMA).parquet(root), start_date, end_date)
    return merged(stored, ["monitor_id"]).select(
        "monitor_id", "passages", F.size("cameras").cast("bigint").alias("cameras"), *S.BAND_EDGES,
        F.hll_sketch_estimate("cars").cast("double").alias("approx_cars"))
