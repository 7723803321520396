"""Packed ``key=value|key=value`` records: read them into maps and fields, edit and repack them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import packed as K


def unpack_kv_records(df: DataFrame, packed_col: str = "packed", first_key: str = "speed",
                      get_key: str = "monitorId", set_key: str = "speed", set_value: str = "0") -> DataFrame:
    """Per record: its map (last repeat wins), the first ``first_key`` value, the ``get_key`` value
    and the record repacked with every ``set_key`` token set to ``set_value``."""
    packed, pairs = F.col(packed_col), F.col("_pairs")
    # Each record is split once, and all of its values are read from the pairs.
    return df.withColumn("_pairs", K.kv_pairs(packed)).select(
        "passage_id",
        K.map_of_pairs(pairs).alias("fields"),
        K.first_of_pairs(pairs, first_key).alias("speed_first"),
        K.first_of_pairs(pairs, get_key).alias("monitor_id"),
        K.kv_set(packed, set_key, set_value).alias("repacked"))
