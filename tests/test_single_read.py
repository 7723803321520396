"""Analyses whose cost must grow with the passages, not with a multiple or a square of them.  All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadwatch.functions import cleaning as C
from roadwatch.functions import packed as K
from roadwatch.operators import buckets as B
from roadwatch.operators import capture_rates as CR
from roadwatch.operators import prepare as P
from roadwatch.operators import trajectories as TJ
from roadwatch.operators import trip_release as RL
from roadwatch.plans import reports as R
from roadwatch.sources import text as TX
from tests import fixtures as FX

NIGHT = dt.datetime(2024, 1, 1, 23, 0)


def passages(spark, rows):
    """Valid passages from (car, monitor, minutes after 23:00)."""
    return spark.createDataFrame(
        [(i, NIGHT.date(), monitor, "00001", car, NIGHT + dt.timedelta(minutes=minutes), 50, "1", "01")
         for i, (car, monitor, minutes) in enumerate(rows)],
        "passage_id long, date date, monitor_id string, camera_id string, car string, action_time timestamp_ntz, speed int, road_id string, area_id string")


def scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("passages") / "stored")
    passages(spark, [("A", "0001", 0), ("A", "0002", 5)]).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("analysis", [TJ.car_trip_segments, TJ.area_od_matrix, RL.trip_ends, P.dedup_double_captures])
def test_passages_are_read_once(stored, analysis):
    assert scans(analysis(stored)) == 1


def test_capture_rates_read_passages_once(spark, stored):
    links = spark.createDataFrame([("0001", "0002")], "from_monitor string, to_monitor string")
    assert scans(CR.monitor_capture_rates(P.dedup_double_captures(stored), links)) == 1


def test_trips_go_on_across_midnight(spark):
    rows = [("A", "0001", 0), ("A", "0002", 45), ("A", "0003", 59), ("A", "0004", 61), ("A", "0005", 91), ("A", "0006", 122), ("A", "0007", 3000)]
    trips = TJ.car_trip_segments(passages(spark, rows)).orderBy("trip_no").collect()
    assert [(t.trip_no, t.passages, t.first_monitor, t.last_monitor, t.monitors) for t in trips] == [
        (1, 1, "0001", "0001", ["0001"]), (2, 4, "0002", "0005", ["0002", "0003", "0004", "0005"]),
        (3, 1, "0006", "0006", ["0006"]), (4, 1, "0007", "0007", ["0007"])]


def test_merged_entries_hold_each_pair_once(spark):
    rows = passages(spark, [("B", "0001", 0), ("A", "0001", 0), ("A", "0001", 1)])
    index = B.monitor_bucket_index(rows)
    assert B.merge_bucket_index(index, index).collect() == index.collect()
    assert [(p.car, p.action_time.minute) for p in index.first().cars] == [("A", 0), ("B", 0), ("A", 1)]


def test_only_whole_tokens_are_set(spark):
    text = "speed=1|xspeed=2|speed=3=4|speed=|junk|speed"
    row = spark.range(1).select(K.kv_set(F.lit(text), "speed", "$0").alias("set"), K.kv_map(F.lit(text)).alias("map")).first()
    assert row.set == "speed=$0|xspeed=2|speed=3=4|speed=$0|junk|speed" and row.map == {"xspeed": "2", "speed": ""}


def test_text_files_are_compressed(spark, tmp_path):
    TX.write_tsv(spark.createDataFrame([("a", None)], "x string, y string"), str(tmp_path / "text"))
    assert [f.endswith(".txt.gz") for f in os.listdir(tmp_path / "text") if f.startswith("part-")].count(False) == 0


def test_companions_are_looked_up_in_stored_passages(spark, tmp_path):
    FX.raw_frame(spark, FX.GOLDEN).write.parquet(str(tmp_path / "monitor_flow_action.parquet"))
    files = R.companion_cars(spark, str(tmp_path)).inputFiles()
    assert files and all("/sightings/" in f for f in files)


def test_valid_rows_keep_copies(spark):
    raw = FX.raw_frame(spark, FX.GOLDEN + [(10, "0001", "00011", " ", "08:00:00", "1", "1", "01")])
    columns = ["passage_id", "car", "monitor_id", "action_time"]
    once = P.valid_passages(raw, "2024-01-01", "2024-01-01").select(columns)
    assert sorted(P.valid_rows(raw.union(raw), columns, "2024-01-01", "2024-01-01").collect()) == sorted(once.union(once).collect())
    assert P.valid_rows(raw, columns, start_date="2024-01-02").isEmpty()


@pytest.mark.parametrize("text, trimmed", [("a", "a"), (" a", "a"), ("a\t", "a"), ("\x0ba b\r\n", "a b"), (" ", ""), ("", ""), ("京A ", "京A"), (None, None)])
def test_white_space_is_trimmed_at_either_end(spark, text, trimmed):
    assert spark.createDataFrame([(text,)], "x string").select(C.trim_text(F.col("x"))).first()[0] == trimmed


@pytest.mark.parametrize("analysis", [B.monitor_bucket_index, TJ.car_trip_segments])
def test_copies_change_no_index_and_no_trip(spark, analysis):
    rows = passages(spark, [("A", "0001", 0), ("A", "0002", 5), ("A", "0003", 70), ("B", "0001", 0)])
    assert sorted(analysis(rows.union(rows)).collect()) == sorted(analysis(rows).collect())


@pytest.mark.parametrize("analysis", [TJ.area_od_matrix, RL.trip_ends])
def test_passages_on_the_way_are_dropped_before_trips_are_put_together(spark, analysis):
    rows = passages(spark, [("A", "0001", 0), ("A", "0002", 5), ("A", "0003", 9), ("A", "0004", 70)])
    found = analysis(rows.union(rows))
    assert "needed" in found._jdf.queryExecution().optimizedPlan().toString() and found.agg(F.sum("trips")).first()[0] == 2


def test_an_entry_of_one_index_is_taken_over(spark):
    old, new = (B.monitor_bucket_index(passages(spark, rows)) for rows in ([("A", "0001", 0), ("B", "0001", 1)], [("C", "0001", 1), ("C", "0002", 2)]))
    merged = {r.monitor_id: [p.car for p in r.cars] for r in B.merge_bucket_index(old, new).collect()}
    assert merged == {"0001": ["A", "B", "C"], "0002": ["C"]}
