"""The project's tables and how to read them.

Every job reads from a folder holding one Parquet dataset per table (``<folder>/<name>.parquet``),
so the same code runs on a laptop copy and on the cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PASSAGES = "monitor_flow_action"
MESSAGES = "flow_messages"
REGISTRY = "monitor_camera_info"
AREAS = "area_info"
TASKS = "analysis_task"
WATCHLIST = "control_cars"
SPEED_LIMITS = "road_speed_limit"
ROAD_LINKS = "road_link"

# The eight text fields of a raw passage, in feed order.
PASSAGE_TEXT_FIELDS = ["date", "monitor_id", "camera_id", "car", "action_time", "speed",
                       "road_id", "area_id"]

RAW_PASSAGE_SCHEMA = T.StructType(
    [T.StructField("passage_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in PASSAGE_TEXT_FIELDS]
    + [T.StructField("received_at", T.TimestampNTZType())])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("monitor_id", T.StringType()),
    T.StructField("camera_id", T.StringType()),
])

AREA_SCHEMA = T.StructType([
    T.StructField("area_id", T.StringType()),
    T.StructField("area_name", T.StringType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("plate_line", T.StringType()),
    T.StructField("listed_at", T.TimestampNTZType()),
    T.StructField("delisted_at", T.TimestampNTZType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_passages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PASSAGES)


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGISTRY)


def areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AREAS)


def tasks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TASKS)


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WATCHLIST)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def speed_limits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SPEED_LIMITS)


def road_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ROAD_LINKS)


def scan_catalog_table(spark: SparkSession, database: str | None, name: str) -> DataFrame:
    """A table registered in the session catalog (a database table, or a temporary view)."""
    return spark.table(f"{database}.{name}" if database else name)
