"""Stored trips against trips counted from the passages themselves."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadwatch.operators import prepare as P
from roadwatch.operators import trajectories as TJ
from roadwatch.plans import trip_rollup as TR
from roadwatch.sources import tables as T
from tests.conftest import data_root


def _check(found, passages):
    exact = {(r.origin_area, r.destination_area): r for r in TJ.area_od_matrix(passages).collect()}
    rows = {(r.origin_area, r.destination_area): r for r in found.collect()}
    assert rows.keys() == exact.keys()
    for key, row in rows.items():
        assert (row.trips, row.avg_duration_seconds) == (exact[key].trips, exact[key].avg_duration_seconds), key
        assert abs(row.approx_cars - exact[key].cars) <= 0.05 * exact[key].cars
    return rows


def test_any_range_of_stored_trips(spark, scratch_dir):
    valid, root = P.valid_passages(T.raw_passages(spark, os.path.join(data_root(), "sf0.01"))), f"{scratch_dir}/trips"
    assert valid.where("date <> to_date(action_time)").count() > 0
    passages = valid.withColumn("date", F.to_date("action_time")).persist()
    first, last = passages.agg(F.min("date"), F.max("date")).first()
    middle = first + (last - first) / 2
    TR.store_trips(passages, root, first, middle)
    TR.store_trips(passages, root, middle, last)
    for start, end in ((None, None), (first + dt.timedelta(2), middle + dt.timedelta(1)), (middle, middle)):
        found = TR.trips_between_areas(spark, root, start, end)
        assert _check(found, P.in_range(passages, start, end))
    passages.unpersist()


def test_trips_across_midnight_and_emptied_days(spark, scratch_dir):
    # Made-up passages: A drives through two midnights with a pause between trips, B twice within a day, C has no area at first.
    seen = [("A", "01 23:40:00", "01"), ("A", "02 00:05:00", "02"), ("A", "02 00:20:00", "03"), ("A", "02 12:00:00", "01"), ("A", "02 23:50:00", "02"),
            ("A", "03 00:20:01", "04"), ("B", "02 08:00:00", "01"), ("B", "02 08:30:00", "03"), ("B", "02 09:00:01", "01"),
            ("C", "01 23:59:59", None), ("C", "02 00:00:00", "01"), ("D", "01 23:59:00", "01"), ("D", "02 00:10:00", None), ("D", "02 00:30:00", "02")]
    rows = [(n, dt.date(2026, 6, int(at[:2])), car, dt.datetime.fromisoformat(f"2026-06-{at}"), area) for n, (car, at, area) in enumerate(seen)]
    passages = spark.createDataFrame(rows, "passage_id long, date date, car string, action_time timestamp_ntz, area_id string")
    root = f"{scratch_dir}/midnight-trips"
    TR.store_trips(passages, root, "2026-06-01", "2026-06-03")
    rows = _check(TR.trips_between_areas(spark, root), passages)
    assert rows["01", "03"].trips == 2 and rows["01", "02"].trips == 1
    _check(TR.trips_between_areas(spark, root, "2026-06-02", "2026-06-02"), passages.where("date = '2026-06-02'"))
    # Passages of the second day are withdrawn.
    left = passages.where("date <> '2026-06-02'")
    TR.store_trips(left, root, "2026-06-02", "2026-06-02")
    _check(TR.trips_between_areas(spark, root), left)
    assert TR.trips_between_areas(spark, root, "2026-06-02", "2026-06-02").count() == 0
