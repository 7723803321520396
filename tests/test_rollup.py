"""Partial results by day against direct results over the same passages."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadwatch.operators import prepare as P
from roadwatch.operators import speed as S
from roadwatch.plans import rollup as RU
from roadwatch.sources import tables as T
from tests.conftest import data_root


def _direct(passages):
    """Exact results of the passages, with the exact number of different cars."""
    return passages.groupBy("monitor_id").agg(F.count("*").alias("passages"), F.count_distinct("camera_id").alias("cameras"), *S.band_counts(),
                                              F.count_distinct("car").cast("double").alias("approx_cars"))


def test_ranges_from_partial_results(spark, scratch_dir):
    raw, root = T.raw_passages(spark, os.path.join(data_root(), "sf0.01")), f"{scratch_dir}/rollup"
    # Four days of arrivals, of which the last holds passages of earlier dates, and one delivered twice.
    days = [f"2026-06-{day:02}" for day in (3, 4, 5, 6)]
    for day in [*days, days[1]]:
        RU.add_load(raw, day, root)
    arrived = raw.where(F.to_date("received_at").cast("string").isin(days))
    assert arrived.where("date < to_date(received_at)").count() > 0
    for start, end in ((None, None), ("2026-06-03", "2026-06-05"), ("2026-06-04", "2026-06-04")):
        found = RU.monitor_traffic(spark, root, start, end)
        exact = {r.monitor_id: r for r in _direct(P.valid_passages(arrived, start, end)).collect()}
        rows = {r.monitor_id: r for r in found.collect()}
        assert rows.keys() == exact.keys() and found.columns == list(exact["0007"].asDict())
        for monitor, row in rows.items():
            cars = exact[monitor].approx_cars
            assert tuple(row)[:-1] == tuple(exact[monitor])[:-1]
            assert row.approx_cars == cars if cars < 100 else abs(row.approx_cars - cars) <= 0.05 * cars
    assert "received_at" not in found._jdf.queryExecution().toString()


def test_interrupted_load_is_delivered_again(spark, scratch_dir):
    # Made-up passages: the interrupted delivery stored one of two dates.
    def row(number, day, car):
        return (number, f"2026-06-{day:02}", "0001", "00011", car, f"2026-06-{day:02} 08:00:00", "50", "1", "01", dt.datetime(2026, 6, 2, 9))

    root, rows = f"{scratch_dir}/interrupted-rollup", [row(1, 1, "A"), row(2, 2, "A"), row(3, 2, "B")]
    for delivered in (rows[:1], rows, rows):
        RU.add_load(spark.createDataFrame(delivered, T.RAW_PASSAGE_SCHEMA), "2026-06-02", root)
    found = RU.monitor_traffic(spark, root).first()
    assert (found.passages, found.cameras, found.normal, found.low, found.approx_cars) == (3, 1, 0, 3, 2.0)
    assert RU.monitor_traffic(spark, root, "2026-07-01").count() == 0
