"""Headerless tab-separated text files of passages and registry rows, and the catalog tables.

Text is read with an explicit schema and no quoting; NULL is an empty field.  Lines with the
wrong number of fields are dropped: each line is read whole and split, so the field count can
be checked before any field is typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.sources.tables import scan_catalog_table


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Lines of ``path`` with exactly ``len(schema)`` tab-separated fields, typed by ``schema``.

    Empty fields are NULL.  Typing uses ``try_cast``, so a field that does not fit its type is
    NULL rather than an error.
    """
    fields = F.split(F.col("value"), "\t", -1)
    lines = spark.read.option("lineSep", "\n").text(path).where(F.size(fields) == len(schema.fields))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.nullif(fields[i], F.lit(""))
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(raw.try_cast(field.dataType).alias(field.name))
    return lines.select(*cols)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write rows as headerless tab-separated text in gzip files, NULL as an empty field, no quoting."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").option("compression", "gzip").text(path)


PASSAGE_FILE_SCHEMA = T.StructType(
    [T.StructField("passage_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in
       ["date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id"]])

PASSAGE_LOAD_SCHEMA = T.StructType(PASSAGE_FILE_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType())])

REGISTRY_FILE_SCHEMA = T.StructType([T.StructField("monitor_id", T.StringType()),
                                     T.StructField("camera_id", T.StringType())])


def read_passage_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Passage text files of nine fields: passage_id then the eight raw text fields."""
    return read_tsv(spark, path, PASSAGE_FILE_SCHEMA)


def load_catalog_tables(spark: SparkSession, passage_path: str, registry_path: str, database: str,
                        location: str, passages_table: str = "monitor_flow_action",
                        registry_table: str = "monitor_camera_info") -> DataFrame:
    """Drop, recreate and load the passage and registry tables from text files.

    Passages keep their text fields as loaded (only passage_id and received_at are typed) and are
    partitioned by ``date``.  Both tables are external tables at ``location`` and are replaced
    whole, so loading the same files twice leaves the same tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    passages = read_tsv(spark, passage_path, PASSAGE_LOAD_SCHEMA)
    registry = read_tsv(spark, registry_path, REGISTRY_FILE_SCHEMA)
    for name, df, parts in ((passages_table, passages, ["date"]), (registry_table, registry, [])):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        # Each date goes to a few tasks, by its size, so no task opens a file for every date.
        writer = (df.hint("rebalance", *parts) if parts else df).write.mode("overwrite").format("parquet").option("path", f"{location}/{name}")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.saveAsTable(f"{database}.{name}")
    return scan_catalog_table(spark, database, passages_table).select(*[f.name for f in PASSAGE_LOAD_SCHEMA.fields])
