"""Row filters that open the analyses: date range, plate list, area and monitor list.

All of them are plain column predicates on typed passages, so they reach the Parquet scan of a
cleaned, date-partitioned table as partition and row-group filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_date_range(passages: DataFrame, start_date=None, end_date=None, columns=None) -> DataFrame:
    """Passages whose ``date`` lies in the inclusive range, optionally projected to ``columns``."""
    if start_date is not None:
        passages = passages.where(F.col("date") >= F.lit(str(start_date)).cast("date"))
    if end_date is not None:
        passages = passages.where(F.col("date") <= F.lit(str(end_date)).cast("date"))
    return passages.select(*columns) if columns else passages


def filter_cars(passages: DataFrame, plates: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Passages in the range of the plates in ``plates`` (column ``car``), as a semi join."""
    return filter_date_range(passages, start_date, end_date).join(plates.select("car").distinct(), "car", "left_semi")


def filter_area(passages: DataFrame, area_id: str, start_date=None, end_date=None) -> DataFrame:
    """Passages in the range in one area."""
    return filter_date_range(passages, start_date, end_date).where(F.col("area_id") == area_id)


def filter_monitors(passages: DataFrame, monitor_ids, start_date=None, end_date=None) -> DataFrame:
    """Passages in the range at any of the given monitors."""
    return filter_date_range(passages, start_date, end_date).where(F.col("monitor_id").isin(*list(monitor_ids)))
