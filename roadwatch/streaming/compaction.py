"""Merging the many small parts of closed days, so that a day is read from few files.

A live store has a folder for each day and micro-batch, and every micro-batch adds files.  Once a day is
closed, its parts are merged into a folder beside the store, and one line in a manifest says up to
which micro-batch the merged part holds the day.  ``read_parts`` reads the merged part and the parts of later
micro-batches.

*Readers and writers go on meanwhile.*  A new state of the manifest is a single file, which appears as a
whole: a reader finds a day's old parts or its merged one, never both or neither.  A run that is
interrupted leaves a folder that no manifest names.  The live jobs never write into a merged part;
passages that arrive later for a closed day are stored as usual and merged by the next run.  Micro-batches
are finished in order, so a day's parts are complete up to the last one found.  One merge may run at a time.

Files that a merged part replaces are no longer read, but stay in place until the store's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_FILE_BYTES = 128 << 20
MANIFEST_SCHEMA = "version bigint, day date, last_batch int, run string"


@dataclass
class Store:
    """A live store: its folder, its columns, and which of them is the day that its folders are named for."""

    path: str
    schema: str
    day: str

    @property
    def merged(self) -> str:
        return f"{self.path.rstrip('/')}_merged"


def _read(spark: SparkSession, schema: str | T.StructType, base: str, paths: list[str]) -> DataFrame | None:
    """Parquet below ``paths``, None if there is nothing yet."""
    try:
        return spark.read.schema(schema).option("basePath", base).parquet(*paths)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def manifest(spark: SparkSession, store: Store) -> list:
    """The latest state of the manifest: for each merged day, its folder and the last micro-batch in it."""
    path = f"{store.merged}/manifest"
    states = _read(spark, MANIFEST_SCHEMA, path, [path])
    rows = states.collect() if states is not None else []
    latest = max((r["version"] for r in rows), default=0)
    return [r for r in rows if r["version"] == latest]


def _by_day(day: str, values: dict) -> Column:
    """The value of the row's day."""
    return F.create_map(*[F.lit(x) for key, value in values.items() for x in (str(key), value)])[F.col(day).cast("string")]


def _files(spark: SparkSession, store: Store, days: list | None, state: list) -> DataFrame | None:
    """Rows of the valid parts with the file each comes from."""
    wanted = [r for r in state if days is None or r["day"] in days]
    below = [store.path] if days is None else [f"{store.path}/{store.day}={{{','.join(map(str, sorted(days)))}}}"]
    parts = _read(spark, store.schema, store.path, below)
    if parts is not None and wanted:
        # Only partition columns are compared, so merged parts are left out before any file is opened.
        parts = parts.where(F.col("batch_id") > F.coalesce(_by_day(store.day, {r["day"]: r["last_batch"] for r in wanted}), F.lit(-1)))
    found = [parts, _read(spark, store.schema, store.merged, [f"{store.merged}/{store.day}={r['day']}/run={r['run']}" for r in wanted]) if wanted else None]
    columns = T.StructType.fromDDL(store.schema).names
    found = [f.select(*columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"), F.lit(k == 0).alias("_new"))
             for k, f in enumerate(found) if f is not None]
    return found[0] if len(found) == 1 else found[0].union(found[1]) if found else None


def read_parts(spark: SparkSession, store: Store, days: list | None = None) -> DataFrame | None:
    """The store's rows, optionally of some days, from merged parts where there are any; None if it has none yet."""
    found = _files(spark, store, days, manifest(spark, store))
    return found.drop("_file", "_bytes", "_new") if found is not None else None


def merge_closed_days(spark: SparkSession, store: Store, as_of, close_after_hours: int = 36,
                      combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge the parts of every day that ended ``close_after_hours`` or more before ``as_of``.

    ``combine`` may join rows of a day that belong together.  Returns ``(day, parts_before, parts_after)``
    for each closed day of the store, where parts are the files that a reader opens.
    """
    state, days = manifest(spark, store), []
    rows = _files(spark, store, None, state)
    if rows is not None:
        closed_at = F.date_add(store.day, 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(int(close_after_hours)))
        parts = rows.where(closed_at <= F.lit(as_of).cast("timestamp_ntz")).groupBy(F.col(store.day).alias("day"), "_file", "_bytes", "_new").agg(
            F.max("batch_id").alias("last_batch"))
        days = parts.groupBy("day").agg(F.count("*").alias("parts"), F.sum("_bytes").alias("bytes"), F.max("_new").alias("new"),
                                        F.max(F.when(F.col("_new"), F.col("last_batch"))).alias("last_batch")).collect()
    files = {r["day"]: -(-r["bytes"] // MAX_FILE_BYTES) for r in days if r["new"]}
    last = {r["day"]: r["last_batch"] for r in days if r["new"] and r["parts"] > files[r["day"]]}
    if last:
        # A micro-batch that ends meanwhile stays out of the merged part.
        some = read_parts(spark, store, list(last)).where(F.col("batch_id") <= _by_day(store.day, last))
        some, run = combine(some) if combine else some, uuid.uuid4().hex[:12]
        # A file for each day, or for each share of a large one.
        some = some.withColumns({"run": F.lit(run), "file": F.pmod(F.xxhash64(*some.columns), _by_day(store.day, files))})
        some.repartition(store.day, "file").write.mode("append").partitionBy(store.day, "run", "file").parquet(store.merged)
        version = max((r["version"] for r in state), default=0) + 1
        lines = {r["day"]: (r["last_batch"], r["run"]) for r in state} | {day: (batch, run) for day, batch in last.items()}
        spark.createDataFrame([(version, day, *line) for day, line in lines.items()], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store.merged}/manifest")
    return spark.createDataFrame([(r["day"], r["parts"], files[r["day"]] if r["day"] in last else r["parts"]) for r in days],
                                 "day date, parts_before bigint, parts_after bigint")
