"""The five-minute checkpoint index: per monitor and bucket, which cars passed and when.

The index can be rebuilt from passages or kept current by merging new passages into a stored
snapshot.  A merge is a full outer join on (monitor_id, range_start) with a de-duplicating set
union, so replaying a delta or merging deltas in any order gives the same index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import timekeys as K
from roadwatch.operators.prepare import VALID_CTE

INDEX_KEYS = ["monitor_id", "range_start"]


def _in_order(keyed: F.Column) -> F.Column:
    """(car, action_time) pairs from structs ``(t, c)``, ordered by time then car."""
    return F.transform(F.sort_array(keyed), lambda k: F.struct(k["c"].alias("car"), k["t"].alias("action_time")))


def _sorted_pairs(pairs: F.Column) -> F.Column:
    """Distinct (car, action_time) pairs ordered by action_time then car."""
    ordered = _in_order(F.transform(pairs, lambda p: F.struct(p["action_time"].alias("t"), p["car"].alias("c"))))
    # In order, a repeated pair follows its first copy, so each is compared with one other and not with all.
    return F.transform(F.array(ordered), lambda s: F.filter(s, lambda p, i: ~p.eqNullSafe(F.get(s, i - 1))))[0]


def add_time_keys(passages: DataFrame, as_of, minutes: int = 5) -> DataFrame:
    """Hour, day and minute keys, the five-minute range label and today and yesterday flags."""
    day = F.to_date("action_time")
    as_of_day = F.lit(str(as_of)).cast("date")
    return passages.select(
        "passage_id", K.date_hour(F.col("action_time")).alias("date_hour"),
        K.date_key(F.col("action_time")).alias("date_key"), K.time_minute(F.col("action_time")).alias("time_minute"),
        K.range_label(K.bucket_start(F.col("action_time"), minutes), minutes).alias("range_time"),
        (day == as_of_day).alias("is_today"), (day == F.date_sub(as_of_day, 1)).alias("is_yesterday"))


def monitor_bucket_index(passages: DataFrame, minutes: int = 5) -> DataFrame:
    """Per (monitor, bucket): the distinct (car, action_time) pairs seen, in time order.

    Copies of a passage change nothing, so they need not be removed before.
    """
    start = K.bucket_start(F.col("action_time"), minutes)
    return (passages.groupBy("monitor_id", start.alias("range_start"))
            .agg(_in_order(F.collect_set(F.struct(F.col("action_time").alias("t"), F.col("car").alias("c")))).alias("cars"))
            .select("monitor_id", "range_start", K.range_label(F.col("range_start"), minutes).alias("range_time"),
                    "cars"))


def upsert_bucket_index(existing: DataFrame, delta_passages: DataFrame, minutes: int = 5) -> DataFrame:
    """Merge new passages into a stored index: extend existing entries, create missing ones."""
    delta = monitor_bucket_index(delta_passages, minutes)
    return merge_bucket_index(existing, delta, minutes)


def merge_bucket_index(existing: DataFrame, delta: DataFrame, minutes: int = 5) -> DataFrame:
    """Merge two indexes entry by entry with a set union of their pairs."""
    old = existing.select(*INDEX_KEYS, F.col("cars").alias("old_cars"))
    new = delta.select(*INDEX_KEYS, F.col("cars").alias("new_cars"))
    # Most entries stand in one index only and are taken over as they are.
    both = F.when(F.col("old_cars").isNotNull() & F.col("new_cars").isNotNull(), _sorted_pairs(F.concat("old_cars", "new_cars")))
    merged = old.join(new, INDEX_KEYS, "full_outer").select(*INDEX_KEYS, F.coalesce(both, "old_cars", "new_cars").alias("cars"))
    return merged.select("monitor_id", "range_start", K.range_label(F.col("range_start"), minutes).alias("range_time"),
                         "cars")


def merge_index_parts(parts: DataFrame, minutes: int = 5) -> DataFrame:
    """One entry from all parts of each (monitor_id, range_start)."""
    merged = parts.groupBy(*INDEX_KEYS).agg(_sorted_pairs(F.flatten(F.collect_list("cars"))).alias("cars"))
    return merged.select("monitor_id", "range_start", K.range_label(F.col("range_start"), minutes).alias("range_time"), "cars")


MONITOR_BUCKET_INDEX_SQL = f"""
WITH {VALID_CTE},
b AS (SELECT DISTINCT monitor_id, time_bucket(INTERVAL 5 MINUTE, action_time) AS range_start, car, action_time FROM valid)
SELECT monitor_id, range_start,
       strftime(range_start, '%Y-%m-%d %H:%M') || '~' || strftime(range_start + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M') AS range_time,
       list({{'car': car, 'action_time': action_time}} ORDER BY action_time, car) AS cars
FROM b GROUP BY monitor_id, range_start
"""

ADD_TIME_KEYS_SQL = f"""
WITH {VALID_CTE}
SELECT passage_id, strftime(action_time, '%Y-%m-%d_%H') AS date_hour, strftime(action_time, '%Y%m%d') AS date_key,
       strftime(action_time, '%Y%m%d%H%M') AS time_minute,
       strftime(time_bucket(INTERVAL 5 MINUTE, action_time), '%Y-%m-%d %H:%M') || '~'
         || strftime(time_bucket(INTERVAL 5 MINUTE, action_time) + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M') AS range_time,
       CAST(action_time AS DATE) = DATE '{{as_of}}' AS is_today,
       CAST(action_time AS DATE) = DATE '{{as_of}}' - INTERVAL 1 DAY AS is_yesterday
FROM valid
"""
