"""Merging closed days of the live stores: readers find the same rows before, after and in spite of it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadwatch.plans import live_runs as LR
from roadwatch.sources import tables as T
from roadwatch.streaming import compaction as CP
from roadwatch.streaming import feed as FD
from roadwatch.streaming import live as LV


def _message(offset, day, car, hour, arrived):
    # Made-up feed records.
    value = "\t".join([f"2026-06-{day}", "0001", "00011", car, f"2026-06-{day} {hour:02}:00:10", "50", "1", "01"])
    return ("traffic_east", 0, offset, value, dt.datetime(2026, 6, arrived, hour, 1))


def test_closed_days_are_read_from_few_files(spark, scratch_dir):
    feed, run = f"{scratch_dir}/closing", f"{scratch_dir}/closing-run"
    paths, index = FD.IngestPaths(f"{run}/passages", f"{run}/quarantine", f"{run}/ck"), f"{run}/index"

    def arrive(*rows):
        spark.createDataFrame(rows, T.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{feed}/flow_messages.parquet")
        FD.start_ingest(FD.read_feed_files(spark, feed), paths, available_now=True).awaitTermination()
        LV.start_bucket_index(FD.passage_stream(spark, paths), index, f"{run}/ick", available_now=True).awaitTermination()

    def found():
        return [sorted(map(str, rows.collect())) for rows in (FD.stored_passages(spark, paths), LV.read_bucket_index(spark, index))]

    def compact(as_of="2026-06-12 12:00:00"):
        return {(r.store, r.date.day): (r.row_count, r.parts_before, r.parts_after) for r in LR.compact_live_stores(spark, paths, index, as_of).collect()}

    arrive(_message(0, 10, "沪A00001", 8, 10), _message(1, 10, "沪B00002", 9, 10))
    arrive(_message(2, 10, "沪C00003", 8, 10), _message(3, 11, "沪A00001", 8, 11))
    before = found()
    assert compact("2026-06-12 11:59:59") == {}
    assert compact() == {("passages", 10): (3, 2, 1), ("index", 10): (2, 2, 1)}
    assert found() == before
    assert compact() == {("passages", 10): (3, 1, 1), ("index", 10): (2, 1, 1)}

    # A passage that comes late for the merged day, and one sent again that is stored there already.
    arrive(_message(4, 10, "沪D00004", 8, 12), _message(5, 10, "沪A00001", 8, 12))
    later = found()
    assert len(later[0]) == 5 and len(later[1]) == len(before[1])
    # A run that fails while it writes changes nothing for readers, and the next one merges everything.
    with pytest.raises(Exception, match="made to fail"):
        CP.merge_closed_days(spark, paths.passage_store, "2026-06-12 12:00:00", combine=lambda rows: rows.withColumn("car", F.raise_error(F.lit("made to fail")).cast("string")))
    assert found() == later
    assert compact() == {("passages", 10): (4, 2, 1), ("index", 10): (2, 2, 1)}
    assert found() == later
    assert CP.read_parts(spark, paths.passage_store, [dt.date(2026, 6, 10)]).count() == 4


def test_large_days_keep_several_files(spark, scratch_dir, monkeypatch):
    store = CP.Store(f"{scratch_dir}/large-days", "id bigint, day date, batch_id int", "day")
    rows = spark.range(0, 40_000, 1, 5).select("id", F.lit("2026-06-01").cast("date").alias("day"), F.spark_partition_id().alias("batch_id"))
    assert CP.read_parts(spark, store) is None and CP.merge_closed_days(spark, store, "2026-07-01").count() == 0
    rows.write.partitionBy("day", "batch_id").parquet(store.path)
    monkeypatch.setattr(CP, "MAX_FILE_BYTES", 70_000)
    first = CP.merge_closed_days(spark, store, "2026-07-01").first()
    assert first.parts_before == 5 and 1 < first.parts_after < 5
    second = CP.merge_closed_days(spark, store, "2026-07-01").first()
    assert (second.parts_before, second.parts_after) == (first.parts_after, first.parts_after)
    assert CP.read_parts(spark, store).agg(F.count("*"), F.count_distinct("id")).first() == (40_000, 40_000)
