"""Trips between areas, stored by day, from which reports of any date range are answered.

``store_trips`` counts each day's trips by the areas that they begin and end in, with a sketch of the plates.
Trips that come close enough to midnight to be part of a longer one are stored one by one.
``trips_between_areas`` joins those of neighbouring days where the pause between them is short, and adds up the
rest; no passage is read again.  A trip that reaches beyond the range counts with its part inside.

Days are those of the passages' times.  Their ``date`` may be a day earlier after midnight, and would tear trips apart.
Storing a range of days replaces exactly those, also days that have no passages any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.operators import prepare as P
from roadwatch.operators.sequences import ORDER
from roadwatch.plans.rollup import SKETCH_SIZE
from roadwatch.session import run_folder
from roadwatch.sources import tables as T

AREAS = ["origin_area", "destination_area"]
# Trips of a row with a car are one trip, which may go on in a neighbouring day.
STORED_SCHEMA = ("origin_area string, destination_area string, car string, start_time timestamp_ntz, end_time timestamp_ntz, max_gap int, "
                 "trips bigint, seconds bigint, cars binary, date date")


def _numbered(rows: DataFrame, keys: list[str], order: list[str], ended: str, begun: str, max_gap) -> DataFrame:
    """``rows`` with ``trip_no``, which grows wherever more than ``max_gap`` seconds passed since the row before."""
    by_time = Window.partitionBy(*keys).orderBy(*order)
    gap = F.timestamp_diff("SECOND", F.lag(ended).over(by_time), F.col(begun))
    return rows.withColumn("paused", F.when(gap > max_gap, 1).otherwise(0)).withColumn("trip_no", F.sum("paused").over(by_time))


def _counted(trips: DataFrame, *keys: str) -> DataFrame:
    seconds = F.timestamp_diff("SECOND", F.col("began"), F.col("ended"))
    return trips.groupBy(*keys).agg(F.count("*").alias("trips"), F.sum(seconds).alias("seconds"), F.hll_sketch_agg("plate", SKETCH_SIZE).alias("cars"))


def day_trips(passages: DataFrame, max_gap: int = 1800) -> DataFrame:
    """What is stored of each day: counted trips, and single ones near midnight."""
    key = F.struct(*[F.col(c) for c in ORDER])
    trips = _numbered(passages, ["date", "car"], ORDER, "action_time", "action_time", max_gap).groupBy("date", F.col("car").alias("plate"), "trip_no").agg(
        F.min("action_time").alias("began"), F.max("action_time").alias("ended"),
        F.min_by("area_id", key).alias("origin_area"), F.max_by("area_id", key).alias("destination_area"))
    midnight, next_midnight = F.col("date").cast("timestamp_ntz"), F.date_add("date", 1).cast("timestamp_ntz")
    is_open = (F.timestamp_diff("SECOND", midnight, F.col("began")) <= max_gap) | (F.timestamp_diff("SECOND", F.col("ended"), next_midnight) <= max_gap)
    single = {"car": "plate", "start_time": "began", "end_time": "ended"}
    trips = trips.where(is_open | (F.col("origin_area").isNotNull() & F.col("destination_area").isNotNull())).withColumns(
        {name: F.when(is_open, F.col(column)) for name, column in single.items()})
    return _counted(trips, "date", *AREAS, *single).withColumn("max_gap", F.lit(int(max_gap)))


def store_trips(passages: DataFrame, root: str, start_date, end_date, max_gap: int = 1800) -> None:
    """Store the trips of valid passages for every day of the inclusive range; all days of a store need the same ``max_gap``.

    ``passages`` must hold all passages of these days by their time.
    """
    bounds = [F.lit(str(day)).cast("date") for day in (start_date, end_date)]
    # A row without trips stands for each day, so that a day that lost its passages is replaced too.
    days = passages.sparkSession.range(1).select(F.explode(F.sequence(*bounds)).alias("date"))
    stored = day_trips(P.in_range(passages.withColumn("date", F.to_date("action_time")), start_date, end_date), max_gap).unionByName(days, allowMissingColumns=True)
    (stored.repartition("date", "origin_area").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(root))


def trips_between_areas(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    """Per pair of areas: trips, about how many different cars, and the mean duration, for the stored days of the range."""
    stored = P.in_range(spark.read.schema(STORED_SCHEMA).parquet(root), start_date, end_date).where("trips IS NOT NULL")
    parts = _numbered(stored.where("car IS NOT NULL"), ["car"], ["start_time"], "end_time", "start_time", F.col("max_gap"))
    joined = parts.groupBy(F.col("car").alias("plate"), "trip_no").agg(
        F.min("start_time").alias("began"), F.max("end_time").alias("ended"),
        F.min_by("origin_area", "start_time").alias("origin_area"), F.max_by("destination_area", "start_time").alias("destination_area")
    ).dropna(subset=AREAS)
    counts = ["trips", "seconds", "cars"]
    return stored.where("car IS NULL").select(*AREAS, *counts).union(_counted(joined, *AREAS).select(*AREAS, *counts)).groupBy(*AREAS).agg(
        F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("cars")).cast("double").alias("approx_cars"),
        (F.sum("seconds") / F.sum("trips")).alias("avg_duration_seconds"))


def area_trip_report(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Clean the folder's passages, store the trips of all their days, and answer the range from the store."""
    run = run_folder(spark, "trip_rollup")
    P.valid_passages(T.raw_passages(spark, folder)).write.parquet(f"{run}/passages")
    passages = spark.read.parquet(f"{run}/passages")
    first, last = passages.select(F.to_date("action_time").alias("day")).agg(F.min("day"), F.max("day")).first()
    if first is None:
        # Any day serves for an empty store.
        first = last = start_date or end_date or "1970-01-01"
    store_trips(passages, f"{run}/trips", first, last)
    return trips_between_areas(spark, f"{run}/trips", start_date, end_date)
