"""Live travel times: how long vehicles take from one monitor to the next along a road link.

A drive joins two successive passages of a car.  A late passage can fall between the two, which removes their
drive and adds others, so each micro-batch compares the drives of its cars before and after its own
passages and stores the differences as counts by link, window and duration.  Added up, they hold every
drive once, however late passages come and however the feed is cut into micro-batches.

The comparison looks passages up in a store of its own, by day, and only in the days that a drive to or from one of
the micro-batch's passages can touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions import timekeys as K
from roadwatch.operators.sequences import with_previous
from roadwatch.streaming.compaction import Store, read_parts
from roadwatch.streaming.feed import ARRIVAL
from roadwatch.streaming.live import start_sink, store_batch, total_counts, with_kept

MAX_SECONDS = 1800
WINDOW_MINUTES = 15
DRIVE = ["from_monitor", "to_monitor", "window_start", "seconds"]
PASSED_SCHEMA = ("car string, monitor_id string, action_time timestamp_ntz, received_at timestamp_ntz, topic string, "
                 "kafka_partition int, msg_offset bigint, change int, day date, batch_id int")
PASSED = ["car", "monitor_id", "action_time", *ARRIVAL]


def passed_store(root: str) -> Store:
    """The changes of passages that the job has seen, by the day of their time."""
    return Store(f"{root}/passed", PASSED_SCHEMA, "day")


def link_drives(passages: DataFrame, links: DataFrame, more: list[str] = []) -> DataFrame:
    """Drives between successive passages of a car that a link joins; ``more`` names columns that keep cars apart."""
    steps = with_previous(passages, ["car", *more], ["monitor_id", "action_time"], 1, order=["action_time", *ARRIVAL], reach=MAX_SECONDS)
    drives = steps.select(
        F.col("prev1_monitor_id").alias("from_monitor"), F.col("monitor_id").alias("to_monitor"),
        K.bucket_start(F.col("action_time"), WINDOW_MINUTES).alias("window_start"),
        F.timestamp_diff("SECOND", F.col("prev1_action_time"), F.col("action_time")).alias("seconds"), *more)
    joined = links.select("from_monitor", "to_monitor").distinct()
    return (drives.where(f"from_monitor <> to_monitor AND seconds BETWEEN 1 AND {MAX_SECONDS}")
            .join(joined, ["from_monitor", "to_monitor"], "left_semi"))


def drive_changes(spark: SparkSession, store: Store, batch_id: int, days: list, links: DataFrame) -> DataFrame:
    """Drives that the stored micro-batch adds or, counted negative, removes."""
    seen = read_parts(spark, store, days).where(F.col("batch_id") <= int(batch_id))
    cars = seen.where(F.col("batch_id") == int(batch_id)).select("car").distinct()
    before = F.sum(F.when(F.col("batch_id") < int(batch_id), F.col("change")).otherwise(0)) > 0
    states = F.array_compact(F.array(F.when(F.col("before"), -1), F.when(F.col("after"), 1)))
    passages = (seen.join(cars, "car", "left_semi").groupBy(*PASSED).agg(before.alias("before"), (F.sum("change") > 0).alias("after"))
                .select(*PASSED, F.explode(states).alias("state")))
    return (link_drives(passages, links, ["state"]).groupBy(*DRIVE).agg(F.sum("state").cast("bigint").alias("drives"))
            .where("drives <> 0"))


def start_travel_times(changes: DataFrame, read_links, root: str, checkpoint: str, trigger_seconds: int = 5,
                       available_now: bool = False):
    """Follow a stream of passage changes; ``read_links`` gives the road links for each micro-batch.

    Both of a micro-batch's writes replace its own earlier ones, so a restart neither loses nor doubles drives.
    """
    spark, store = changes.sparkSession, passed_store(root)
    reach = F.make_dt_interval(secs=F.lit(MAX_SECONDS))
    columns = spark.createDataFrame([], "from_monitor string, to_monitor string, window_start timestamp_ntz, seconds bigint, drives bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session, time = batch.sparkSession, F.col("action_time")
        (batch.select(*PASSED, "change", F.to_date("action_time").alias("day"), F.lit(int(batch_id)).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(store.path))
        near = batch.select(F.explode(F.array(*[F.to_date(t) for t in (time - reach, time, time + reach)])).alias("day")).distinct()
        days = [r["day"] for r in near.collect()]
        found = drive_changes(session, store, batch_id, days, read_links(session)) if days else columns
        store_batch(found.select(columns.columns), batch_id, f"{root}/drives")

    spark.createDataFrame([], PASSED_SCHEMA).write.mode("append").partitionBy("day", "batch_id").parquet(store.path)
    return start_sink(changes, handle, columns, f"{root}/drives", checkpoint, trigger_seconds, available_now)


def travel_times(drives: DataFrame) -> DataFrame:
    """Drives and their median duration per link and window, from counts by duration."""
    return drives.groupBy("from_monitor", "to_monitor", "window_start").agg(
        F.sum("drives").cast("bigint").alias("drives"), F.percentile("seconds", 0.5, F.col("drives")).alias("median_seconds")).select(
        "from_monitor", "to_monitor", "window_start",
        (F.col("window_start") + F.make_dt_interval(mins=F.lit(WINDOW_MINUTES))).alias("window_end"), "drives", "median_seconds")


def current_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Travel times of all windows so far, also of those that still fill."""
    return travel_times(total_counts(spark, f"{root}/drives", DRIVE, ["drives"]))


LIVE_LINK_TRAVEL_TIMES_SQL = with_kept("""
, steps AS (
  SELECT lag(monitor_id) OVER w AS from_monitor, monitor_id AS to_monitor, time_bucket(INTERVAL 15 MINUTE, action_time) AS window_start,
         date_diff('second', lag(action_time) OVER w, action_time) AS seconds
  FROM kept WINDOW w AS (PARTITION BY car ORDER BY action_time, received_at, topic, kafka_partition, msg_offset))
SELECT from_monitor, to_monitor, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS drives, median(seconds) AS median_seconds
FROM steps s WHERE from_monitor <> to_monitor AND seconds BETWEEN 1 AND 1800
  AND EXISTS (SELECT 1 FROM road_link l WHERE l.from_monitor = s.from_monitor AND l.to_monitor = s.to_monitor)
GROUP BY ALL
""")
