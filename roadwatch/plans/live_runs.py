"""Ready-made replays of the live jobs over a folder's stored feed.

Each run reads the stored message records as a stream, in a new run folder under the
checkpoint root (so reruns start fresh), processes everything available and returns the
resulting table.  Live deployments call the same ``roadwatch.streaming`` functions with a
Kafka source and a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.session import run_folder
from roadwatch.sources import tables as T
from roadwatch.streaming import compaction as CP
from roadwatch.streaming import feed as FD
from roadwatch.streaming import live as LV
from roadwatch.streaming import travel_times as TT


def _ingest(spark: SparkSession, folder: str, run: str) -> FD.IngestPaths:
    paths = FD.IngestPaths(passages=f"{run}/passages", quarantine=f"{run}/quarantine",
                           checkpoint=f"{run}/checkpoints/ingest")
    FD.start_ingest(FD.read_feed_files(spark, folder), paths, available_now=True).awaitTermination()
    return paths


def stream_parse_passages(spark: SparkSession, folder: str) -> DataFrame:
    paths = _ingest(spark, folder, run_folder(spark, "stream_parse_passages"))
    return FD.stored_passages(spark, paths)


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    paths = _ingest(spark, folder, run_folder(spark, "stream_quarantine"))
    return FD.stored_quarantine(spark, paths)


def _windows(spark, folder, job, agg_of, keys):
    run = run_folder(spark, job)
    paths = _ingest(spark, folder, run)
    agg = agg_of(FD.passage_stream(spark, paths))
    LV.start_update_sink(agg, f"{run}/windows", f"{run}/checkpoints/windows", available_now=True).awaitTermination()
    return LV.latest_windows(spark, f"{run}/windows", keys)


def _counts(spark, folder, job, count, keys, sums, follow=FD.passage_changes):
    run = run_folder(spark, job)
    paths = _ingest(spark, folder, run)
    LV.start_partial_counts(follow(spark, paths), count, f"{run}/counts", f"{run}/checkpoints/counts",
                            available_now=True).awaitTermination()
    return LV.total_counts(spark, f"{run}/counts", keys, sums)


def live_monitor_speed(spark: SparkSession, folder: str) -> DataFrame:
    return _windows(spark, folder, "live_monitor_speed", LV.monitor_speed_windows, ["window_start", "monitor_id"])


def live_monitor_speed_arrival_time(spark: SparkSession, folder: str) -> DataFrame:
    sums = _counts(spark, folder, "live_monitor_speed_arrival_time", lambda s: LV.speed_sums(s, "received_at"),
                   ["window_start", "window_end", "monitor_id"], ["car_count", "speed_sum"])
    return LV.with_mean_speed(sums)


def live_area_flow_5min(spark: SparkSession, folder: str) -> DataFrame:
    return LV.area_flow(_windows(spark, folder, "live_area_flow_5min", LV.area_flow_parts, ["window_start", "area_id", "part"]))


def live_busiest_monitors(spark: SparkSession, folder: str) -> DataFrame:
    return LV.busiest_per_window(_counts(spark, folder, "live_busiest_monitors", LV.monitor_arrival_counts,
                                         ["window_start", "window_end", "monitor_id"], ["passages"]))


def live_road_congestion(spark: SparkSession, folder: str) -> DataFrame:
    counts = _counts(spark, folder, "live_road_congestion", LV.road_speed_counts, ["road_id", "window_start"], ["passages", "speed_sum"], FD.passage_stream)
    return LV.congestion_spells(counts, T.speed_limits(spark, folder))


def live_link_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "live_link_travel_times")
    paths = _ingest(spark, folder, run)
    TT.start_travel_times(FD.passage_changes(spark, paths), lambda s: T.road_links(s, folder), f"{run}/travel_times",
                          f"{run}/checkpoints/travel_times", available_now=True).awaitTermination()
    return TT.current_travel_times(spark, f"{run}/travel_times")


def live_watchlist_hits(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "live_watchlist_hits")
    paths = _ingest(spark, folder, run)
    LV.start_watchlist_alerts(FD.passage_changes(spark, paths), lambda s: T.watchlist(s, folder),
                              f"{run}/hits", f"{run}/checkpoints/hits", available_now=True).awaitTermination()
    return LV.current_hits(spark, f"{run}/hits")


def stream_bucket_index(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_bucket_index")
    paths = _ingest(spark, folder, run)
    LV.start_bucket_index(FD.passage_stream(spark, paths), f"{run}/index", f"{run}/checkpoints/index",
                          available_now=True).awaitTermination()
    return LV.read_bucket_index(spark, f"{run}/index")


def compact_live_stores(spark: SparkSession, paths: FD.IngestPaths, index_root: str, as_of=None, close_after_hours: int = 36) -> DataFrame:
    """Merge the parts of closed days in the passage store and the vehicle index.

    ``as_of`` defaults to the latest arrival of a kept passage.  One row for each store and closed day: the
    rows that readers find, and the files they open before and after.
    """
    if as_of is None:
        as_of = FD.stored_passages(spark, paths).agg(F.max("received_at")).first()[0]
    merged = CP.merge_closed_days(spark, paths.passage_store, as_of, close_after_hours)
    entries = CP.merge_closed_days(spark, LV.index_store(index_root), as_of, close_after_hours, LV.whole_entries)
    found = {"passages": (merged, FD.stored_passages(spark, paths).select(F.col("date").alias("day"))),
             "index": (entries, LV.read_bucket_index(spark, index_root).select(F.to_date("range_start").alias("day")))}
    report = [days.join(rows.groupBy("day").agg(F.count("*").alias("row_count")), "day").select(
        F.lit(store).alias("store"), F.col("day").alias("date"), "row_count", "parts_before", "parts_after") for store, (days, rows) in found.items()]
    return report[0].union(report[1])
