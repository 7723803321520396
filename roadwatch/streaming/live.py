"""Live jobs over the stream of kept passages: windows, the watch-list alert and the vehicle index.

Every ``foreachBatch`` sink stores its rows in a folder of its own for each micro-batch, replaced on
replay, so a restart doubles nothing.  Windows on event time run as streaming aggregates in update
mode: the current value of a window is its row from the latest batch that touched it, and a
watermark bounds their state.  Windows on arrival time, which no passage may miss, need neither
state nor watermark: each micro-batch stores its own counts and sums, which are added up on reading.
They follow the stream of changes, so a passage leaves its old window when an earlier copy turns up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions import timekeys as K
from roadwatch.operators import buckets as B
from roadwatch.operators.limits import known_limits
from roadwatch.streaming.compaction import Store, read_parts


def store_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Store a micro-batch's rows; one without rows leaves an empty file that has the columns."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def start_sink(stream: DataFrame, handle: Callable[[DataFrame, int], None], columns: DataFrame, path: str, checkpoint: str,
           trigger_seconds: int, available_now: bool, mode: str = "append"):
    """Start a query with the given sink, whose log can be read at once: it begins with an empty batch."""
    store_batch(stream.sparkSession.createDataFrame([], columns.schema), -1, path)
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()


def start_update_sink(agg: DataFrame, path: str, checkpoint: str, trigger_seconds: int = 5,
                      available_now: bool = False):
    """Run a streaming aggregate in update mode into a batch-versioned Parquet log."""
    return start_sink(agg, lambda df, bid: store_batch(df, bid, path), agg, path, checkpoint, trigger_seconds,
                  available_now, "update")


def latest_windows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest emitted row of every key in a batch-versioned log."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def start_partial_counts(passages: DataFrame, count: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                         trigger_seconds: int = 5, available_now: bool = False):
    """Store ``count(micro-batch)`` for every micro-batch, to be added up by ``total_counts``."""
    return start_sink(passages, lambda df, bid: store_batch(count(df), bid, path), count(passages), path, checkpoint,
                  trigger_seconds, available_now)


def total_counts(spark: SparkSession, path: str, keys: list[str], sums: list[str]) -> DataFrame:
    """Counts and sums of all micro-batches, added up for each key that still counts something; the count comes first."""
    totals = spark.read.parquet(path).groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
    return totals.where(F.col(sums[0]) != 0)


def _event_time(df: DataFrame, time_col: str, watermark: str | None) -> DataFrame:
    """Add ``_t``, the zone-less time read as a session-zone timestamp, watermarked if asked.

    Watermarks need a zoned timestamp; with the session zone at UTC the cast keeps wall-clock
    times, and window bounds are cast back to zone-less times on output.
    """
    out = df.withColumn("_t", F.col(time_col).cast("timestamp"))
    return out.withWatermark("_t", watermark) if watermark else out


def _change(passages: DataFrame) -> Column:
    """What a row adds to a count: its ``change`` in a stream of changes, else 1."""
    return F.col("change") if "change" in passages.columns else F.lit(1)


def _bounds(w: str = "w"):
    return [F.col(f"{w}.start").cast("timestamp_ntz").alias("window_start"),
            F.col(f"{w}.end").cast("timestamp_ntz").alias("window_end")]


def speed_sums(passages: DataFrame, time_col: str, size: str = "1 minute", slide: str = "10 seconds",
               watermark: str | None = None) -> DataFrame:
    """Per (sliding window, monitor): passages with a known speed and their speed sum."""
    rows = _event_time(passages.where(F.col("speed") >= 0), time_col, watermark)
    agg = rows.groupBy(F.window("_t", size, slide).alias("w"), "monitor_id").agg(
        F.sum(_change(passages)).cast("bigint").alias("car_count"), F.sum(F.col("speed") * _change(passages)).cast("bigint").alias("speed_sum"))
    return agg.select(*_bounds(), "monitor_id", "car_count", "speed_sum")


def with_mean_speed(sums: DataFrame) -> DataFrame:
    """Add the integer mean speed of each window."""
    return sums.withColumn("avg_speed", F.expr("speed_sum DIV car_count"))


def monitor_speed_windows(passages: DataFrame, size: str = "1 minute", slide: str = "10 seconds",
                          watermark: str | None = "2 minutes") -> DataFrame:
    """Speeds in windows of event time; passages later than ``watermark`` may be left out."""
    return with_mean_speed(speed_sums(passages, "action_time", size, slide, watermark))


def area_flow_parts(passages: DataFrame, size: str = "5 minutes", watermark: str = "2 minutes", parts: int = 64) -> DataFrame:
    """Per (tumbling event-time window, area): passages and distinct plates, in ``parts`` parts by plate.

    A part's set of plates lives in state only until the watermark passes the window's end, and no state row
    holds all plates of a busy area.  A plate is always in the same part, so ``area_flow`` can add them up.
    """
    agg = (_event_time(passages, "action_time", watermark)
           .groupBy(F.window("_t", size).alias("w"), "area_id", F.pmod(F.xxhash64("car"), F.lit(int(parts))).cast("int").alias("part"))
           .agg(F.count(F.lit(1)).alias("passages"), F.collect_set("car").alias("plates")))
    return agg.select(*_bounds(), "area_id", "part", "passages", F.size("plates").cast("bigint").alias("cars"))


def area_flow(parts: DataFrame) -> DataFrame:
    """The windows of ``area_flow_parts`` as a whole."""
    return parts.groupBy("window_start", "window_end", "area_id").agg(
        F.sum("passages").cast("bigint").alias("passages"), F.sum("cars").cast("bigint").alias("cars"))


def monitor_arrival_counts(passages: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Per (tumbling arrival-time window, monitor): passages."""
    agg = _event_time(passages, "received_at", None).groupBy(
        F.window("_t", size).alias("w"), "monitor_id").agg(F.sum(_change(passages)).cast("bigint").alias("passages"))
    return agg.select(*_bounds(), "monitor_id", "passages")


def busiest_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest monitors of each window, ties by monitor_id, with rank."""
    w = Window.partitionBy("window_start").orderBy(F.desc("passages"), F.asc("monitor_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
            .select("window_start", "window_end", "rank", "monitor_id", "passages"))


def watchlist_hits(batch: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Passages whose plate equals a line listed when the passage arrived; each passage once."""
    listed = watchlist.select(F.col("plate_line").alias("car"), "listed_at", "delisted_at")
    on = ((batch["car"] == listed["car"]) & (listed["listed_at"] <= batch["received_at"])
          & (listed["delisted_at"].isNull() | (batch["received_at"] < listed["delisted_at"])))
    return batch.join(listed, on, "left_semi").select(
        "topic", "kafka_partition", "msg_offset", "car", "monitor_id", "camera_id", "action_time", "received_at")


def start_watchlist_alerts(changes: DataFrame, read_watchlist, path: str, checkpoint: str,
                           trigger_seconds: int = 5, available_now: bool = False):
    """Alert on listed plates in a stream of changes; the watch-list is read afresh for every micro-batch.

    ``read_watchlist`` is a function of the session returning the current list; a list that
    cannot be read fails the batch loudly.  Hits are written under ``batch_id=N``, so a replayed
    batch replaces its own hits.  A passage that an earlier copy replaces is taken back with ``change`` -1,
    whether or not it was a hit, and the copy is judged by its own arrival; see ``current_hits``.
    """
    def hits(batch: DataFrame) -> DataFrame:
        added = watchlist_hits(batch.where("change = 1"), read_watchlist(batch.sparkSession)).withColumn("change", F.lit(1))
        return added.union(batch.where("change = -1").select(added.columns))

    return start_partial_counts(changes, hits, path, checkpoint, trigger_seconds, available_now)


def current_hits(spark: SparkSession, path: str) -> DataFrame:
    """The hits of all micro-batches, without those taken back."""
    log = spark.read.parquet(path)
    identity = ["topic", "kafka_partition", "msg_offset"]
    taken_back = log.where("change = -1").select(*identity)
    return log.where("change = 1").join(taken_back, identity, "left_anti").drop("change", "batch_id")


def start_bucket_index(passages: DataFrame, root: str, checkpoint: str, trigger_seconds: int = 5,
                       available_now: bool = False):
    """Add every micro-batch to the five-minute index, which is kept in parts by day.

    A micro-batch writes only the entries it has passages for, into the days they belong to, so no
    stored day is written again however late a passage arrives.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        part = B.monitor_bucket_index(batch).select("monitor_id", "range_start", "cars", F.to_date("range_start").alias("day"))
        (part.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(root))

    passages.sparkSession.createDataFrame([], INDEX_SCHEMA).write.mode("append").partitionBy("day", "batch_id").parquet(root)
    writer = passages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()


INDEX_SCHEMA = ("monitor_id string, range_start timestamp_ntz, cars array<struct<car:string,action_time:timestamp_ntz>>, "
                "day date, batch_id int")


def index_store(root: str) -> Store:
    return Store(root, INDEX_SCHEMA, "day")


def whole_entries(parts: DataFrame) -> DataFrame:
    """The index's parts with one row for each entry, which then belongs to no single micro-batch."""
    return B.merge_index_parts(parts).select("monitor_id", "range_start", "cars", F.to_date("range_start").alias("day"), F.lit(0).alias("batch_id"))


def read_bucket_index(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    """The index with the parts of all micro-batches merged, optionally for a range of days."""
    parts = read_parts(spark, index_store(root))
    if start_date is not None:
        parts = parts.where(F.col("day") >= F.lit(str(start_date)).cast("date"))
    if end_date is not None:
        parts = parts.where(F.col("day") <= F.lit(str(end_date)).cast("date"))
    return B.merge_index_parts(parts)


def road_speed_counts(passages: DataFrame, minutes: int = 5) -> DataFrame:
    """Per (road, event-time window): passages with a known speed and their speed sum."""
    return passages.where("speed >= 0 AND road_id IS NOT NULL").groupBy(
        "road_id", K.bucket_start(F.col("action_time"), minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("passages"), F.sum("speed").cast("bigint").alias("speed_sum"))


def congestion_spells(counts: DataFrame, limits: DataFrame, minutes: int = 5, min_passages: int = 3, share: float = 0.5) -> DataFrame:
    """Unbroken runs of windows in which a road's mean speed is below ``share`` of its limit.

    A spell shows as soon as its first window does, and grows while it lasts.
    """
    slow = (counts.where(F.col("passages") >= min_passages).join(known_limits(limits), "road_id")
            .where(F.col("speed_sum") < F.lit(float(share)) * F.col("limit_kmh") * F.col("passages")))
    # Windows that directly follow each other have the same distance to their number in the road's order.
    width = F.make_dt_interval(mins=F.lit(int(minutes)))
    number = F.row_number().over(Window.partitionBy("road_id").orderBy("window_start"))
    run = F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("window_start")) - number * int(minutes)
    return slow.withColumn("run", run).groupBy("road_id", "run").agg(
        F.min("window_start").alias("congested_from"), (F.max("window_start") + width).alias("congested_to"),
        F.sum("passages").alias("passages"), (F.sum("speed_sum") / F.sum("passages")).alias("avg_speed")).drop("run")


# Reference SQL (DuckDB) of the live jobs over a one-batch replay of the stored feed: with one
# micro-batch nothing is behind the watermark, so each equals the batch aggregate of kept passages.
def with_kept(body: str) -> str:
    from roadwatch.streaming.feed import STREAM_TYPED_CTE
    return f"WITH {STREAM_TYPED_CTE}\n{body}"


_SPEED_WINDOWS_BODY = """
, w AS (SELECT monitor_id, speed,
               unnest(generate_series(time_bucket(INTERVAL 10 SECOND, {time}) - INTERVAL 50 SECOND,
                                      time_bucket(INTERVAL 10 SECOND, {time}), INTERVAL 10 SECOND)) AS window_start
        FROM kept WHERE speed >= 0)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, monitor_id, count(*) AS car_count,
       sum(speed)::BIGINT AS speed_sum, (sum(speed) // count(*))::BIGINT AS avg_speed
FROM w GROUP BY ALL
"""

LIVE_MONITOR_SPEED_SQL = with_kept(_SPEED_WINDOWS_BODY.replace("{time}", "action_time"))

LIVE_MONITOR_SPEED_ARRIVAL_TIME_SQL = with_kept(_SPEED_WINDOWS_BODY.replace("{time}", "received_at"))

LIVE_AREA_FLOW_5MIN_SQL = with_kept("""
SELECT time_bucket(INTERVAL 5 MINUTE, action_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, action_time) + INTERVAL 5 MINUTE AS window_end,
       area_id, count(*) AS passages, count(DISTINCT car) AS cars
FROM kept GROUP BY ALL
""")

LIVE_BUSIEST_MONITORS_SQL = with_kept("""
, c AS (SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start, monitor_id, count(*) AS passages
        FROM kept GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, rank, monitor_id, passages FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY passages DESC, monitor_id) AS INTEGER) AS rank
  FROM c) r
WHERE rank <= 3
""")

LIVE_WATCHLIST_HITS_SQL = with_kept("""
SELECT topic, kafka_partition, msg_offset, car, monitor_id, camera_id, action_time, received_at FROM kept k
WHERE EXISTS (SELECT 1 FROM control_cars w WHERE w.plate_line = k.car AND w.listed_at <= k.received_at
              AND (w.delisted_at IS NULL OR k.received_at < w.delisted_at))
""")

STREAM_BUCKET_INDEX_SQL = with_kept("""
, b AS (SELECT DISTINCT monitor_id, time_bucket(INTERVAL 5 MINUTE, action_time) AS range_start, car, action_time FROM kept)
SELECT monitor_id, range_start,
       strftime(range_start, '%Y-%m-%d %H:%M') || '~' || strftime(range_start + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M') AS range_time,
       list({'car': car, 'action_time': action_time} ORDER BY action_time, car) AS cars
FROM b GROUP BY monitor_id, range_start
""")

LIVE_ROAD_CONGESTION_SQL = with_kept("""
, slow AS (SELECT k.road_id, time_bucket(INTERVAL 5 MINUTE, action_time) AS w, count(*) AS n, sum(speed) AS s
           FROM kept k JOIN road_speed_limit l ON k.road_id = l.road_id WHERE speed >= 0 AND limit_kmh > 0
           GROUP BY k.road_id, w, limit_kmh HAVING count(*) >= 3 AND avg(speed) < limit_kmh / 2),
runs AS (SELECT *, w - row_number() OVER (PARTITION BY road_id ORDER BY w) * INTERVAL 5 MINUTE AS run FROM slow)
SELECT road_id, min(w) AS congested_from, max(w) + INTERVAL 5 MINUTE AS congested_to, sum(n)::BIGINT AS passages, sum(s) / sum(n) AS avg_speed
FROM runs GROUP BY road_id, run
""")
