"""Streaming ingest, live windows and alerts on a small made-up feed, including a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadwatch.sources import tables as T
from roadwatch.streaming import feed as FD
from roadwatch.streaming import live as LV


def _msg(topic, part, off, value, second):
    return (topic, part, off, value, dt.datetime(2026, 6, 27, 8, 0, 0) + dt.timedelta(seconds=second))


def _value(mon, car, time, speed="50"):
    return "\t".join(["2026-06-27", mon, "00011", car, f"2026-06-27 {time}", speed, "1", "01"])


# Made-up feed records: a repeated record, a resent value, malformed values and another topic.
FEED_1 = [
    _msg("traffic_east", 0, 0, _value("0001", "沪A00001", "08:00:00"), 1),
    _msg("traffic_east", 0, 0, _value("0001", "沪A00001", "08:00:00"), 1),
    _msg("traffic_west", 1, 0, _value("0001", "沪A00001", "08:00:00"), 20),
    _msg("traffic_east", 0, 1, _value("0002", "沪B00002", "08:00:30", "70") + "\r", 31),
    _msg("traffic_east", 0, 2, "2026-06-27\t0002\t00011", 32),
    _msg("traffic_east", 0, 3, _value("0002", "未识别", "08:00:40"), 40),
    _msg("traffic_debug", 0, 0, _value("0003", "沪C00003", "08:00:50"), 50),
]
FEED_2 = [
    _msg("traffic_east", 0, 4, _value("0001", "沪B00002", "08:01:05", "90") + "\t", 65),
]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, T.MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def test_ingest_quarantine_restart_and_windows(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    run = os.path.join(scratch_dir, "ingest")
    paths = FD.IngestPaths(f"{run}/passages", f"{run}/quarantine", f"{run}/ck")
    _write(spark, FEED_1, f"{feed}/part1")
    src = lambda: spark.readStream.schema(T.MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(feed)
    FD.start_ingest(src(), paths, available_now=True).awaitTermination()
    kept = {(r.topic, r.msg_offset): r for r in FD.stored_passages(spark, paths).collect()}
    assert set(kept) == {("traffic_east", 0), ("traffic_east", 1)}
    assert kept[("traffic_east", 1)].speed == 70
    reasons = {r.msg_offset: r.reason for r in FD.stored_quarantine(spark, paths).collect()}
    assert reasons == {2: "field_count", 3: "no_car"}
    # Restart with the same checkpoint after more data arrives: nothing is lost or doubled.
    _write(spark, FEED_2, f"{feed}/part2")
    FD.start_ingest(src(), paths, available_now=True).awaitTermination()
    FD.start_ingest(src(), paths, available_now=True).awaitTermination()
    assert FD.stored_passages(spark, paths).count() == 3
    assert FD.stored_quarantine(spark, paths).count() == 2

    windows = LV.monitor_speed_windows(FD.passage_stream(spark, paths))
    LV.start_update_sink(windows, f"{run}/w", f"{run}/wck", available_now=True).awaitTermination()
    got = LV.latest_windows(spark, f"{run}/w", ["window_start", "monitor_id"])
    per_monitor = {r.monitor_id: r for r in got.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("car_count").alias("n")).collect()}
    assert per_monitor["0001"].windows == 12 and per_monitor["0001"].n == 12
    assert got.where("monitor_id = '0002'").agg(F.max("avg_speed")).first()[0] == 70

    # Watch-list: the plate is listed from 08:00:40, so only the later passage alerts.
    listed = [("沪B00002", dt.datetime(2026, 6, 27, 8, 0, 40), None), ("沪B00002 ", dt.datetime(2026, 6, 1), None)]
    LV.start_watchlist_alerts(FD.passage_changes(spark, paths),
                              lambda s: s.createDataFrame(listed, T.WATCHLIST_SCHEMA),
                              f"{run}/hits", f"{run}/hck", available_now=True).awaitTermination()
    hits = LV.current_hits(spark, f"{run}/hits").collect()
    assert [(h.car, h.msg_offset) for h in hits] == [("沪B00002", 4)]


# Made-up feed in three micro-batches: a value resent an hour later, whose earliest copy comes last
# from a lagging partition, and a value with one trailing tab too many.
BATCHES = [
    [_msg("traffic_east", 0, 0, _value("0001", "沪A00001", "08:00:00"), 3600),
     _msg("traffic_east", 0, 1, _value("0002", "沪B00002", "08:00:10") + "\r", 3601),
     _msg("traffic_east", 0, 9, _value("0002", "沪B00002", "08:00:20") + "\t\t", 3602)],
    [_msg("traffic_east", 0, 2, _value("0001", "沪C00003", "08:59:00", "90"), 3660),
     _msg("traffic_east", 0, 3, _value("0001", "沪A00001", "08:00:00"), 7200)],
    [_msg("traffic_west", 1, 0, _value("0001", "沪A00001", "08:00:00"), 5),
     _msg("traffic_west", 1, 1, _value("0001", "沪D00004", "08:00:03", "10"), 6)],
]

# Listed after the earliest copy of the first passage arrived, but before the one that was processed first.
LISTED = [(car, dt.datetime(2026, 6, 27, 8, 30), None) for car in ("沪A00001", "沪C00003", "沪D00004")]


def test_resent_and_lagging_records_count_once(spark, scratch_dir):
    feed, run = os.path.join(scratch_dir, "lagging"), os.path.join(scratch_dir, "lagging-run")
    paths = FD.IngestPaths(f"{run}/passages", f"{run}/quarantine", f"{run}/ck")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    for number, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, T.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{feed}/flow_messages.parquet")
        FD.start_ingest(FD.read_feed_files(spark, feed), paths, available_now=True).awaitTermination()
        stream, changes = FD.passage_stream(spark, paths), FD.passage_changes(spark, paths)
        LV.start_partial_counts(changes, LV.monitor_arrival_counts, f"{run}/counts", f"{run}/cck", available_now=True).awaitTermination()
        LV.start_partial_counts(changes, lambda s: LV.speed_sums(s, "received_at"), f"{run}/speeds", f"{run}/sck", available_now=True).awaitTermination()
        LV.start_watchlist_alerts(changes, lambda s: s.createDataFrame(LISTED, T.WATCHLIST_SCHEMA), f"{run}/hits", f"{run}/hck", available_now=True).awaitTermination()
        LV.start_bucket_index(stream, f"{run}/index", f"{run}/ick", available_now=True).awaitTermination()
        if number == 0:
            before = {f: os.stat(f).st_mtime_ns for d, _, names in os.walk(f"{run}/index") for f in (os.path.join(d, n) for n in names) if "/day=" in f}
    kept = {r.car: (r.topic, r.msg_offset) for r in FD.stored_passages(spark, paths).collect()}
    assert kept == {"沪A00001": ("traffic_west", 0), "沪B00002": ("traffic_east", 1), "沪C00003": ("traffic_east", 2), "沪D00004": ("traffic_west", 1)}
    assert {r.value[-2:]: r.reason for r in FD.stored_quarantine(spark, paths).collect()} == {"\t\t": "field_count"}
    # However the feed is cut into micro-batches, live results are those of the stored passages.
    stored, window = FD.stored_passages(spark, paths), ["window_start", "window_end", "monitor_id"]
    for log, sums, count in (("counts", ["passages"], LV.monitor_arrival_counts), ("speeds", ["car_count", "speed_sum"], lambda s: LV.speed_sums(s, "received_at"))):
        live = LV.total_counts(spark, f"{run}/{log}", window, sums)
        assert sorted(map(tuple, live.collect())) == sorted(map(tuple, count(stored).collect()))
    counts = LV.total_counts(spark, f"{run}/counts", window, ["passages"]).where("monitor_id = '0001'")
    assert {r.window_start.hour: r.passages for r in counts.collect()} == {8: 2, 9: 1}
    hits = {(r.car, r.received_at.hour) for r in LV.current_hits(spark, f"{run}/hits").collect()}
    assert hits == {("沪C00003", 9)}
    index = LV.read_bucket_index(spark, f"{run}/index").where("monitor_id = '0001'").collect()
    assert sorted(len(r.cars) for r in index) == [1, 2]
    assert all(os.stat(f).st_mtime_ns == t for f, t in before.items())
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_feed_without_matches_gives_empty_tables(spark, scratch_dir):
    feed, run = os.path.join(scratch_dir, "empty-feed"), os.path.join(scratch_dir, "empty-run")
    paths = FD.IngestPaths(f"{run}/passages", f"{run}/quarantine", f"{run}/ck")
    _write(spark, [_msg("traffic_debug", 0, 0, "no part of the feed", 1)], f"{feed}/flow_messages.parquet")
    FD.start_ingest(FD.read_feed_files(spark, feed), paths, available_now=True).awaitTermination()
    assert FD.stored_passages(spark, paths).count() == 0 and FD.stored_quarantine(spark, paths).count() == 0
    LV.start_watchlist_alerts(FD.passage_changes(spark, paths), lambda s: s.createDataFrame([], T.WATCHLIST_SCHEMA),
                              f"{run}/hits", f"{run}/hck", available_now=True).awaitTermination()
    hits = LV.current_hits(spark, f"{run}/hits")
    assert hits.count() == 0 and "car" in hits.columns


def test_feed_as_file_and_as_directory(spark, scratch_dir, sf0001):
    folder = os.path.join(scratch_dir, "feed-directory")
    T.messages(spark, sf0001).repartition(3).write.parquet(f"{folder}/flow_messages.parquet")
    found = []
    for number, source in enumerate((sf0001, folder)):
        run = f"{scratch_dir}/feed-source-{number}"
        paths = FD.IngestPaths(f"{run}/passages", f"{run}/quarantine", f"{run}/ck")
        FD.start_ingest(FD.read_feed_files(spark, source), paths, available_now=True).awaitTermination()
        found.append(sorted(map(tuple, FD.stored_passages(spark, paths).select(*FD.IDENTITY).collect())))
    assert found[0] == found[1] and found[0]
