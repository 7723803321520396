"""Relational stores: the area dimension over JDBC.

Spark's JDBC source does the work; the driver jar of the store must be on the classpath.
Results are stored as Parquet only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_areas(spark: SparkSession, url: str, table: str = "area_info", properties: dict | None = None) -> DataFrame:
    """The area dimension: the first column as ``area_id`` text, the second as ``area_name``."""
    df = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
    first, second = df.columns[0], df.columns[1]
    return df.select(F.col(first).cast("string").alias("area_id"), F.col(second).cast("string").alias("area_name"))
