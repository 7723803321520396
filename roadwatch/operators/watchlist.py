"""Passages of listed plates: a given plate list, or the watch-list as it stood at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.prepare import VALID_CTE


def plates_frame(spark, plates) -> DataFrame:
    """A one-column DataFrame of distinct plates from a Python list."""
    return spark.createDataFrame([(p,) for p in dict.fromkeys(plates or [])], "car string")


def car_passages_in_list(passages: DataFrame, plates: DataFrame) -> DataFrame:
    """Passages whose car equals a listed plate exactly; list repeats change nothing.

    The list may be long, so it is a semi join, broadcast only when its measured size is small.
    """
    listed = plates.select(F.col("car")).distinct()
    return passages.join(listed, "car", "left_semi").select(
        "passage_id", "date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id")


def listed_plates(watchlist: DataFrame, as_of) -> DataFrame:
    """Plate lines listed at ``as_of``: listed_at <= as_of < delisted_at (or never delisted)."""
    at = F.lit(str(as_of)).cast("timestamp_ntz")
    return (watchlist.where((F.col("listed_at") <= at) & (F.col("delisted_at").isNull() | (F.col("delisted_at") > at)))
            .select(F.col("plate_line").alias("car")).distinct())


def watchlist_history(passages: DataFrame, watchlist: DataFrame, as_of) -> DataFrame:
    """Every passage of the plates listed at ``as_of``, lines compared as whole exact text."""
    return passages.join(listed_plates(watchlist, as_of), "car", "left_semi").select(
        "passage_id", "car", "monitor_id", "camera_id", "action_time", "area_id")


CAR_PASSAGES_IN_LIST_SQL = f"""
WITH {VALID_CTE}
SELECT passage_id, date, monitor_id, camera_id, car, action_time, speed, road_id, area_id
FROM valid WHERE car IN ({{plates}})
"""

WATCHLIST_HISTORY_SQL = f"""
WITH {VALID_CTE}
SELECT passage_id, car, monitor_id, camera_id, action_time, area_id FROM valid
WHERE car IN (SELECT plate_line FROM control_cars WHERE listed_at <= TIMESTAMP '{{as_of}}'
              AND (delisted_at IS NULL OR delisted_at > TIMESTAMP '{{as_of}}'))
"""
