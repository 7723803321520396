"""Per-task result tables: rows are stored under their task id, and a rerun replaces them.

Each task has a folder of its own in a result table, which its run writes as a whole.  A rerun
leaves other tasks' rows alone, and one without rows leaves none behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.session import checkpoint_root


def results_root(spark: SparkSession) -> str:
    """Where result tables live: ``roadwatch.results.dir``, else ``results`` under the checkpoint root."""
    root = spark.conf.get("roadwatch.results.dir", None)
    return (root or f"{checkpoint_root(spark)}/results").rstrip("/")


def write_task_results(df: DataFrame, task_id: int, table: str, root: str) -> str:
    """Replace the rows of ``task_id`` in ``table`` by those of ``df``, which may have none."""
    path = f"{root}/{table}"
    df.write.mode("overwrite").parquet(f"{path}/task_id={int(task_id)}")
    return path


def read_task_results(spark: SparkSession, table: str, root: str) -> DataFrame:
    """A stored result table with ``task_id`` first."""
    df = spark.read.parquet(f"{root}/{table}")
    return df.select(F.col("task_id").cast("bigint").alias("task_id"), *[c for c in df.columns if c != "task_id"])
