"""Streaming ingest of the live passage feed.

The feed delivers message records (topic, partition, offset, value, broker time); the value is
one passage as eight tab-separated text fields.  ``start_ingest`` runs a Structured Streaming
query in 5-second micro-batches whose ``foreachBatch`` sink:

* keeps only the feed's topics and drops repeated records (same topic, partition and offset),
* splits and types the value, holding malformed or invalid records apart with a reason,
* drops values resent under a new offset, however much later, keeping the earliest copy,
* appends kept passages to a table partitioned by date, and quarantined records to their own.

Every write of micro-batch N replaces exactly the ``batch_id=N`` partitions it owns, so a batch
replayed after a failure rewrites the same rows: the sinks are idempotent and, with the query's
checkpoint, a restart neither loses nor doubles rows.  Equal values have the same date and copies of
a record the same arrival day, so repeats are looked up in exactly those partitions.  A copy that
arrived earlier but is processed later is stored as a correction, with the identity and arrival of the copy
it replaces: ``stored_passages`` applies corrections, and ``passage_changes`` streams them to the live
jobs that depend on the arrival.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions import cleaning as C
from roadwatch.operators import prepare as P
from roadwatch.sources import tables as T
from roadwatch.streaming.compaction import Store, read_parts

FEED_TOPICS = ["traffic_east", "traffic_west"]
IDENTITY = ["topic", "kafka_partition", "msg_offset"]
PASSAGE_OUT = ["topic", "kafka_partition", "msg_offset", "date", "monitor_id", "camera_id", "car", "action_time",
               "speed", "road_id", "area_id", "received_at"]
ARRIVAL = ["received_at", "topic", "kafka_partition", "msg_offset"]
PASSAGE_SCHEMA = ("topic string, kafka_partition int, msg_offset bigint, monitor_id string, camera_id string, "
                  "car string, action_time timestamp_ntz, speed int, road_id string, area_id string, "
                  "received_at timestamp_ntz, value string, "
                  "replaces struct<received_at:timestamp_ntz,topic:string,kafka_partition:int,msg_offset:bigint>, "
                  "date date, batch_id int")
QUARANTINE_SCHEMA = ("topic string, kafka_partition int, msg_offset bigint, reason string, value string, "
                     "received_at timestamp_ntz, received_date date, batch_id int")
QUARANTINE_OUT = ["topic", "kafka_partition", "msg_offset", "reason", "value", "received_at"]


def read_feed_files(spark: SparkSession, folder: str, table: str = T.MESSAGES,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored message records as a stream, from ``<table>.parquet`` in ``folder``: a file or a directory of part files."""
    reader = spark.readStream.schema(T.MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Spark follows a plain path only if it is a directory; a pattern may also name a single file.
    return reader.parquet(T.table_path(folder, f"{table[:-1]}[{table[-1]}]"))


def read_feed_kafka(spark: SparkSession, bootstrap_servers: str, topics=FEED_TOPICS,
                    options: dict | None = None) -> DataFrame:
    """The live feed from Kafka, mapped onto the stored message schema (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("value").cast("string").alias("value"),
        F.to_timestamp_ntz(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("received_at"))


def split_value(messages: DataFrame) -> DataFrame:
    """Split each value into the eight raw passage fields, or mark it malformed.

    One trailing carriage return and then one trailing tab are removed first; the value must then
    split on tabs into exactly eight fields.  The split is computed once as an array column and
    the fields are read from it.
    """
    body = F.regexp_replace(F.regexp_replace(F.col("value"), r"\r\z", ""), r"\t\z", "")
    parts = messages.select("*", F.split(body, "\t", -1).alias("_fields"))
    ok = F.col("value").isNotNull() & (F.size("_fields") == 8)
    cols = [F.when(ok, F.nullif(F.col("_fields")[i], F.lit(""))).alias(name)
            for i, name in enumerate(T.PASSAGE_TEXT_FIELDS)]
    return parts.select(*messages.columns, ok.alias("well_formed"), *cols)


def typed_records(messages: DataFrame) -> DataFrame:
    """Typed passage fields of each record with ``reason``: NULL for a valid passage, else why not."""
    split = split_value(messages)
    text = {n: F.col(n) for n in T.PASSAGE_TEXT_FIELDS}
    clean = {n: C.clean_text(c) for n, c in text.items()}
    typed = split.select(
        *IDENTITY, "value", "received_at", "well_formed",
        C.parse_date(clean["date"]).alias("date"),
        C.pad_digits(clean["monitor_id"], 4).alias("monitor_id"),
        C.pad_digits(clean["camera_id"], 5).alias("camera_id"),
        C.clean_plate(text["car"]).alias("car"),
        C.parse_action_time(clean["action_time"]).alias("action_time"),
        C.parse_speed(clean["speed"]).alias("speed"),
        clean["road_id"].alias("road_id"),
        C.pad_digits(clean["area_id"], 2).alias("area_id"))
    reason = F.when(~F.col("well_formed"), "field_count").otherwise(P.reason_expr())
    return typed.withColumn("reason", reason)


def first_per(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


@dataclass
class IngestPaths:
    """Where the ingest writes: kept passages, quarantined records and the query checkpoint."""
    passages: str
    quarantine: str
    checkpoint: str

    @property
    def passage_store(self) -> Store:
        return Store(self.passages, PASSAGE_SCHEMA, "date")

    @property
    def quarantine_store(self) -> Store:
        return Store(self.quarantine, QUARANTINE_SCHEMA, "received_date")


def ingest_batch(batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Process one micro-batch into the passage and quarantine tables, idempotently by batch id."""
    spark = batch.sparkSession
    records = first_per(batch.where(F.col("topic").isin(*FEED_TOPICS)), IDENTITY, [F.col("received_at")])
    # Both sinks and the days to look up come from the typed records, computed once per micro-batch.
    typed = typed_records(records).withColumn("received_date", F.to_date("received_at")).persist()
    try:
        is_valid = F.col("reason").isNull()
        days = typed.agg(F.collect_set(F.when(is_valid, F.col("date"))).alias("passages"),
                         F.collect_set(F.when(~is_valid, F.col("received_date"))).alias("quarantine")).first()
        arrival = F.struct(*ARRIVAL)
        kept = first_per(typed.where(is_valid), ["value"], [F.col(c) for c in ARRIVAL])
        earlier = _stored(spark, paths.passage_store, days["passages"], batch_id)
        if earlier is not None:
            first = earlier.groupBy("value").agg(F.min(arrival).alias("first_arrival"))
            kept = kept.join(first, "value", "left").where(F.col("first_arrival").isNull() | (arrival < F.col("first_arrival")))
            kept = kept.withColumn("replaces", F.col("first_arrival"))
        else:
            kept = kept.withColumn("replaces", F.when(F.lit(False), arrival))
        quarantined = typed.where(~is_valid)
        earlier = _stored(spark, paths.quarantine_store, days["quarantine"], batch_id)
        if earlier is not None:
            quarantined = quarantined.join(earlier.select(*IDENTITY), IDENTITY, "left_anti")
        _write(kept.select(*PASSAGE_OUT, "value", "replaces"), batch_id, "date", paths.passages)
        _write(quarantined.select(*QUARANTINE_OUT, "received_date"), batch_id, "received_date", paths.quarantine)
    finally:
        typed.unpersist()


def _write(rows: DataFrame, batch_id: int, day: str, path: str) -> None:
    (rows.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day, "batch_id").parquet(path))


def _stored(spark: SparkSession, store: Store, days: list, batch_id: int) -> DataFrame | None:
    """Rows that earlier batches stored for the given days, listing only those days; None if there are none."""
    stored = read_parts(spark, store, days) if days else None
    return stored.where(F.col("batch_id") < int(batch_id)) if stored is not None else None


def start_ingest(messages: DataFrame, paths: IngestPaths, trigger_seconds: int = 5, available_now: bool = False):
    """Start the ingest query; ``available_now`` processes what is there and stops."""
    # The tables exist from the start, so they can be read and followed before a row is kept.
    for store in (paths.passage_store, paths.quarantine_store):
        messages.sparkSession.createDataFrame([], store.schema).write.mode("append").partitionBy(store.day, "batch_id").parquet(store.path)
    writer = (messages.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, paths)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()


def stored_passages(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Kept passages written by the ingest, with the record identity of each value's earliest copy."""
    return first_per(read_parts(spark, paths.passage_store), ["date", "value"], [F.col(c) for c in ARRIVAL]).select(*PASSAGE_OUT)


def stored_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return read_parts(spark, paths.quarantine_store).select(*QUARANTINE_OUT)


def _follow_passages(spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(PASSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(paths.passages)


def passage_stream(spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """The kept passages as a stream, each value once, for live jobs that look at the passage and not at its arrival."""
    return _follow_passages(spark, paths, max_files_per_trigger).where("replaces IS NULL").select(*PASSAGE_OUT)


def passage_changes(spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """The kept passages as a stream of changes, for live jobs that depend on identity or arrival.

    ``change`` is 1 for a passage that is new and -1 for one that an earlier copy replaces; the copy follows
    with 1.  Whatever is added up over ``change`` agrees with ``stored_passages``, however the feed is cut
    into micro-batches.
    """
    rows = _follow_passages(spark, paths, max_files_per_trigger)
    own = F.struct(*[F.col(c) for c in ARRIVAL], F.lit(1).alias("change"))
    old = F.struct(*[F.col(f"replaces.{c}").alias(c) for c in ARRIVAL], F.lit(-1).alias("change"))
    changes = F.explode(F.when(F.col("replaces").isNull(), F.array(own)).otherwise(F.array(old, own)))
    return rows.select(*[c for c in PASSAGE_OUT if c not in ARRIVAL], changes.alias("_of")).select(
        *[F.col(f"_of.{c}") if c in ARRIVAL else F.col(c) for c in PASSAGE_OUT], "_of.change")


# Reference SQL (DuckDB) of a replay of the stored feed, as one batch, over ``flow_messages``.
def _typed_messages_sql() -> str:
    from roadwatch.operators.prepare import TYPED_PASSAGES_SQL
    source = r"""(
    SELECT rid AS passage_id,
           CASE WHEN len(f) = 8 THEN nullif(f[1], '') END AS date,
           CASE WHEN len(f) = 8 THEN nullif(f[2], '') END AS monitor_id,
           CASE WHEN len(f) = 8 THEN nullif(f[3], '') END AS camera_id,
           CASE WHEN len(f) = 8 THEN nullif(f[4], '') END AS car,
           CASE WHEN len(f) = 8 THEN nullif(f[5], '') END AS action_time,
           CASE WHEN len(f) = 8 THEN nullif(f[6], '') END AS speed,
           CASE WHEN len(f) = 8 THEN nullif(f[7], '') END AS road_id,
           CASE WHEN len(f) = 8 THEN nullif(f[8], '') END AS area_id,
           received_at
    FROM split_records)"""
    return TYPED_PASSAGES_SQL.replace("FROM monitor_flow_action", f"FROM {source}")


STREAM_RECORDS_CTE = r"""records AS (
  SELECT * FROM flow_messages WHERE topic IN ('traffic_east', 'traffic_west')
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, msg_offset ORDER BY received_at) = 1),
split_records AS (
  SELECT row_number() OVER () AS rid, *,
         string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\t$', ''), chr(9)) AS f
  FROM records)"""

STREAM_TYPED_CTE = f"""{STREAM_RECORDS_CTE},
typed AS (
  SELECT s.topic, s.kafka_partition, s.msg_offset, s.value, s.received_at, len(s.f) = 8 AS well_formed, t.*
         EXCLUDE (passage_id, received_at, raw_date, raw_monitor_id, raw_camera_id, raw_car, raw_action_time,
                  raw_speed, raw_road_id, raw_area_id)
  FROM split_records s JOIN ({_typed_messages_sql()}) t ON s.rid = t.passage_id),
classified AS (
  SELECT *, CASE WHEN NOT well_formed THEN 'field_count' WHEN date IS NULL THEN 'bad_date'
                 WHEN monitor_id IS NULL THEN 'bad_monitor' WHEN camera_id IS NULL THEN 'bad_camera'
                 WHEN car IS NULL THEN 'no_car' WHEN action_time IS NULL THEN 'bad_time' END AS reason
  FROM typed),
kept AS (
  SELECT * FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY received_at, topic, kafka_partition, msg_offset) = 1)"""

STREAM_PARSE_PASSAGES_SQL = f"""
WITH {STREAM_TYPED_CTE}
SELECT topic, kafka_partition, msg_offset, date, monitor_id, camera_id, car, action_time, speed, road_id, area_id,
       received_at FROM kept
"""

STREAM_QUARANTINE_SQL = f"""
WITH {STREAM_TYPED_CTE}
SELECT topic, kafka_partition, msg_offset, reason, value, received_at FROM classified WHERE reason IS NOT NULL
"""
