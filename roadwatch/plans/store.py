"""The cleaned passage table: cleaned once, laid out by car, read by every analysis.

``build_clean_passages`` types, validates and de-duplicates the raw passages and stores the valid rows by
``date``, within a day in a fixed number of buckets by ``car``.  Analyses then read
``read_clean_passages`` with a date range, which prunes days and columns at the scan, instead of
cleaning raw text for each query.  All rows of a car lie in the same bucket of every day, so analyses that
follow cars need no shuffle of the passages if they are told so::

    from roadwatch.operators import trajectories
    passages = store.read_clean_passages(spark, "/warehouse/passages_clean", "2026-06-01", "2026-06-14")
    trajectories.passage_gaps(passages, lies_together=True)

Every build writes a folder of its own, and a manifest then says from which build each day is read.  A
build of a date range replaces exactly the days of that range, also those without valid passages any
more.  The manifest's new state is a single file, so readers find all days of a build or none.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import prepare as P
from roadwatch.sources import tables as T

BUCKETS = 64
COLUMNS = ("passage_id bigint, monitor_id string, camera_id string, car string, action_time timestamp_ntz, speed int, road_id string, "
           "area_id string, received_at timestamp_ntz")
MANIFEST_SCHEMA = "version bigint, day date, build string, buckets int"


def _manifest(spark: SparkSession, target: str) -> tuple[int, int | None, dict]:
    """The latest version, its number of buckets, and the build of each day."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target}/manifest").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    version = max((r["version"] for r in rows), default=0)
    latest = [r for r in rows if r["version"] == version]
    return version, latest[0]["buckets"] if latest else None, {r["day"]: r["build"] for r in latest if r["day"]}


def _table(spark: SparkSession, target: str, buckets: int) -> str:
    """The session's name for the stored passages of all builds; the files don't depend on it."""
    name = f"clean_passages_{hashlib.sha256(f'{target} {buckets}'.encode()).hexdigest()[:12]}"
    location = f"{target}/passages".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({COLUMNS}, build string, date date) USING parquet PARTITIONED BY (build, date) "
              f"CLUSTERED BY (car) SORTED BY (car, action_time, passage_id) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def build_clean_passages(spark: SparkSession, folder: str, target: str, start_date=None, end_date=None, buckets: int = BUCKETS) -> str:
    """Store the valid passages of ``folder``, optionally of one date range, below ``target``.

    A store keeps the number of buckets that it began with.
    """
    target, build = target.rstrip("/"), uuid.uuid4().hex[:12]
    version, known_buckets, builds = _manifest(spark, target)
    buckets = known_buckets or int(buckets)
    name = _table(spark, target, buckets)
    valid = P.valid_passages(T.raw_passages(spark, folder), start_date, end_date).withColumn("build", F.lit(build))
    valid.select(spark.table(name).columns).repartition(buckets, "car").write.mode("append").insertInto(name)
    days = [r["date"] for r in spark.table(name).where(F.col("build") == build).select("date").distinct().collect()]
    outside = {day: old for day, old in builds.items()
               if (start_date is not None and str(day) < str(start_date)) or (end_date is not None and str(day) > str(end_date))}
    # A line without a day keeps the number of buckets even if no day is left.
    lines = [(version + 1, None, None, buckets), *[(version + 1, day, b, buckets) for day, b in (outside | dict.fromkeys(days, build)).items()]]
    spark.createDataFrame(lines, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/manifest")
    return target


def read_clean_passages(spark: SparkSession, target: str, start_date=None, end_date=None) -> DataFrame:
    """The cleaned passages with ``date`` in the inclusive range, which is all that is read."""
    target = target.rstrip("/")
    _, buckets, builds = _manifest(spark, target)
    if buckets is None:
        raise ValueError(f"no cleaned passages are stored in {target}")
    name = _table(spark, target, buckets)
    if builds:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    # Only folder names are compared, so other builds are left out before any file is opened.
    current = F.map_from_arrays(*[F.array(*map(F.lit, x)).cast("array<string>") for x in (map(str, builds), builds.values())])
    valid = spark.table(name).where(F.col("build") == current[F.col("date").cast("string")])
    return P.in_range(valid, start_date, end_date).select(*P.NORMALIZED_COLUMNS)
