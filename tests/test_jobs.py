"""Task-driven jobs and reports on small made-up tables, with the expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import buckets as B
from roadwatch.operators import prepare as P
from roadwatch.operators import watchlist as W
from roadwatch.plans import reports as R
from roadwatch.plans import tasks as TK
from roadwatch.sources import results as RS
from roadwatch.sources import tables as T
from tests import fixtures as FX

DAY = "2024-01-01"
# Made-up tasks over the nine passages of the shared fixture; the last range has no passages.
TASKS = [
    (1, "monitor_state", {"topNum": ["2"]}, DAY), (2, "speed_topn", {}, DAY), (3, "area_collision", {}, DAY),
    (4, "car_track", {"cars": ["C,Z"]}, DAY), (5, "random_extract", {"extractNum": ["4"]}, DAY),
    (6, "area_top3_road", {}, DAY), (7, "road_convert_rate", {"roadFlow": ["0001,0002,0003"]}, DAY),
    (8, "monitor_state", {"topNum": ["2"]}, "2025-01-01"), (9, "car_track", {"cars": ["A"]}, "2025-01-01"), (10, "no_such_type", {}, DAY),
]


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    root = os.path.join(scratch_dir, "made-up-tables")
    tasks = [(i, "made up", f"{DAY} 00:00:00", None, None, kind, "created", json.dumps(params | {"startDate": [day], "endDate": [day]}))
             for i, kind, params, day in TASKS]
    frames = {
        T.PASSAGES: FX.raw_frame(spark, FX.GOLDEN), T.REGISTRY: FX.registry_frame(spark), T.AREAS: FX.area_frame(spark, ["01", "02"]),
        T.TASKS: spark.createDataFrame(tasks, "task_id long, task_name string, create_time string, start_time string, finish_time string, "
                                              "task_type string, task_status string, task_param string"),
        T.WATCHLIST: spark.createDataFrame([("C", dt.datetime(2023, 1, 1), None), ("A", dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1))], T.WATCHLIST_SCHEMA)}
    for name, frame in frames.items():
        frame.write.parquet(T.table_path(root, name))
    return root


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set("roadwatch.results.dir", str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset("roadwatch.results.dir")


def test_checkpoint_health_job(spark, folder, store):
    row = R.checkpoint_health_job(spark, folder, 1).first()
    assert (row.task_id, row.normal_monitor_count, row.normal_camera_count, row.abnormal_monitor_count, row.abnormal_camera_count) == (1, 2, 4, 2, 3)
    top = RS.read_task_results(spark, "topn_monitor_car_count", store).collect()
    assert {(r.task_id, r.monitor_id, r.car_count) for r in top} == {(1, "0001", 3), (1, "0002", 3)}
    details = RS.read_task_results(spark, "topn_monitor_detail_info", store)
    assert {r.passage_id for r in details.collect()} == {1, 2, 4, 5, 6, 8}


def test_speeding_top_job(spark, folder, store):
    rows = R.speeding_top_job(spark, folder, 2).collect()
    fastest = {}
    for r in rows:
        fastest[r.monitor_id] = max(fastest.get(r.monitor_id, 0), r.speed)
    assert len(rows) == 9 and fastest == {"0001": 119, "0002": 90, "0003": 130, "0005": 200}


def test_area_cooccurrence_job(spark, folder, store):
    assert {r.car for r in R.area_cooccurrence_job(spark, folder, 3).collect()} == {"A", "B"}


def test_random_extract_job(spark, folder, store):
    drawn = R.random_extract_job(spark, folder, 5).collect()
    hours = {"A": {"08", "09"}, "B": {"08"}, "C": {"23"}, "D": {"10"}}
    assert drawn and all(r.date_hour[-2:] in hours[r.car] for r in drawn)
    cars = {r.car for r in drawn}
    details = {r.passage_id for r in RS.read_task_results(spark, "random_extract_car_detail_info", store).collect()}
    assert details == {p[0] for p in FX.GOLDEN if p[3] in cars}


def test_sampled_car_details_has_each_passage_once(spark):
    passages = P.valid_passages(FX.raw_frame(spark, FX.GOLDEN))
    sample = spark.createDataFrame([("A", f"{DAY}_08"), ("A", f"{DAY}_09"), ("Z", f"{DAY}_09")], "car string, date_hour string")
    from roadwatch.operators.sampling import sampled_car_details
    assert sorted(r.passage_id for r in sampled_car_details(passages, sample).collect()) == [1, 2, 3, 4, 5]


def test_area_top_roads_job(spark, folder, store):
    rows = [(r.task_id, r.area_name, r.road_id, r.rank) for r in R.area_top_roads_job(spark, folder, 6).collect()]
    assert sorted(rows) == [(6, "01", "1", 1), (6, "01", "3", 2), (6, "02", "2", 1)]


def test_route_conversion_job(spark, folder, store):
    rows = R.route_conversion_job(spark, folder, 7).collect()
    # Of three passages at 0001, two go on to 0002 and one of those to 0003.
    assert sorted((r.task_id, r.step, r.prev_matches, r.matches) for r in rows) == [(7, 2, 3, 2), (7, 3, 2, 1)]


def test_run_task_finishes_with_and_without_rows(spark, folder, store):
    found = {t: tuple(R.run_task(spark, folder, t).first()) for t in (1, 4, 9, 10)}
    assert found == {1: (1, "monitor_state", "finished", 1), 4: (4, "car_track", "finished", 1),
                     9: (9, "car_track", "finished", 0), 10: (10, "no_such_type", "rejected", 0)}
    with pytest.raises(Exception):
        R.run_task(spark, folder, 999)


def test_task_id_from_the_setting(spark, folder, store):
    assert R.run_task(spark, folder).first().task_id == 1
    spark.conf.set("roadwatch.task.id", "4")
    try:
        assert R.run_task(spark, folder).first().task_id == 4
        assert R.run_task(spark, folder, 9).first().task_id == 9
    finally:
        spark.conf.unset("roadwatch.task.id")


def test_rerun_without_rows_clears_earlier_ones(spark, store):
    rows = spark.createDataFrame([("x", 1)], "name string, n int")
    RS.write_task_results(rows, 1, "table", store)
    RS.write_task_results(rows, 2, "table", store)
    RS.write_task_results(rows.limit(0), 1, "table", store)
    assert [tuple(r) for r in RS.read_task_results(spark, "table", store).collect()] == [(2, "x", 1)]


def test_every_valid_task_of_the_tables_finishes(spark, sf0001, store):
    valid = TK.parse_task_params(T.tasks(spark, sf0001)).where("is_valid AND task_type = 'car_track'").select("task_id").collect()
    assert valid and all(R.run_task(spark, sf0001, r.task_id).first().outcome == "finished" for r in valid)


def test_health_summary_history(spark, folder):
    found = {r.task_id: (r.normal_monitor_count, r.normal_camera_count) for r in R.health_summary_history(spark, folder).collect()}
    assert found == {1: (2, 4), 8: (0, 0)}


def test_quarantine_is_stored_and_counted(spark, scratch_dir, capfd):
    rows = FX.GOLDEN + [(20, "0001", "00011", None, "08:00:00", "5", "1", "01"), (21, "0001", "00011", "未识别", "x", "5", "1", "01"),
                        (22, "0001", "00011", "E", "25:61:00", "5", "1", "01")]
    FX.raw_frame(spark, rows).write.parquet(T.table_path(f"{scratch_dir}/quarantine-tables", T.PASSAGES))
    stored = R.quarantine_invalid_passages(spark, f"{scratch_dir}/quarantine-tables", show=False)
    assert {(r.passage_id, r.reason) for r in stored.collect()} == {(20, "no_car"), (21, "no_car"), (22, "bad_time")}
    assert stored.inputFiles()
    assert {tuple(r) for r in P.quarantine_counts(stored).collect()} == {("no_car", 2), ("bad_time", 1)}


def test_watchlist_history_and_plate_list(spark, folder):
    passages = P.valid_passages(FX.raw_frame(spark, FX.GOLDEN))
    assert {r.passage_id for r in R.watchlist_history(spark, folder).collect()} == {8}
    listed = W.car_passages_in_list(passages, W.plates_frame(spark, ["B", "D", "B"]))
    assert sorted(r.passage_id for r in listed.collect()) == [6, 7, 9]


def test_time_keys(spark):
    keys = {r.passage_id: r for r in B.add_time_keys(P.valid_passages(FX.raw_frame(spark, FX.GOLDEN)), "2024-01-02").collect()}
    r = keys[2]
    assert (r.date_hour, r.date_key, r.time_minute, r.range_time) == (
        f"{DAY}_08", "20240101", "202401010804", f"{DAY} 08:00~{DAY} 08:05")
    assert not r.is_today and r.is_yesterday


def _traffic(spark, per_hour):
    """Made-up passages: ``per_hour(day, hour)`` of them at monitor 0001 for four weeks from a Monday."""
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour), per_hour(day, hour)) for day in range(28) for hour in range(24)]
    frame = spark.createDataFrame([r for r in rows if r[1]], "t timestamp_ntz, n int").select("t", F.explode(F.sequence(F.lit(1), "n")).alias("i"))
    return frame.select(F.lit("0001").alias("monitor_id"), F.to_date("t").alias("date"), F.col("t").alias("action_time"), F.lit("A").alias("car"))
