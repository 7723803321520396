"""The store of cleaned passages: rebuilding days, and following cars without a shuffle."""

import os

import pytest

from roadwatch.operators import funnel as FU
from roadwatch.operators import prepare as P
from roadwatch.operators import trajectories as TJ
from roadwatch.plans import store
from roadwatch.sources import tables as T
from tests import fixtures as FX
from tests.conftest import data_root


def _rows(df):
    return sorted(map(str, df.collect()))


def test_analyses_of_the_clean_store(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    target = store.build_clean_passages(spark, folder, f"{scratch_dir}/clean", buckets=4)
    clean = store.read_clean_passages(spark, target, "2026-06-03", "2026-06-09")
    direct = P.valid_passages(T.raw_passages(spark, folder), "2026-06-03", "2026-06-09").select(clean.columns)
    assert _rows(clean) == _rows(direct) and _rows(store.read_clean_passages(spark, target)) == _rows(
        P.valid_passages(T.raw_passages(spark, folder)).select(clean.columns))
    gaps = TJ.passage_gaps(clean, lies_together=True)
    plan = gaps._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "build=" not in plan.split("PushedFilters")[1]
    assert _rows(gaps) == _rows(TJ.passage_gaps(direct))
    assert _rows(FU.route_prefix_counts(clean, "0001,0002", lies_together=True)) == _rows(FU.route_prefix_counts(direct, "0001,0002"))


def test_rebuilt_days_are_replaced(spark, scratch_dir):
    folder, target = f"{scratch_dir}/rebuilt", f"{scratch_dir}/rebuilt-store"

    def build(days, *date_range):
        # Made-up passages: one car on each day.
        raw = [FX.raw_rows([(n, "0001", "00011", car, "08:00:00", "50", "1", "01")], f"2024-01-{day:02}") for n, (day, car) in enumerate(days.items())]
        spark.createDataFrame(sum(raw, []), T.RAW_PASSAGE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/monitor_flow_action.parquet")
        store.build_clean_passages(spark, folder, target, *date_range, buckets=2)
        return {r.date.day: r.car for r in store.read_clean_passages(spark, target).collect()}

    with pytest.raises(ValueError, match="no cleaned passages"):
        store.read_clean_passages(spark, target)
    assert build({1: None}) == {}
    assert build({1: "A", 2: "A", 3: "A"}) == {1: "A", 2: "A", 3: "A"}
    # Within the range, the second day has no valid passage any more; days outside of it stay.
    assert build({1: "B", 2: None, 3: "B", 4: "B"}, "2024-01-02", "2024-01-03") == {1: "A", 3: "B"}
    assert build({2: "C"}) == {2: "C"}
    assert build({5: None}) == {} and store.read_clean_passages(spark, target, "2024-01-01").count() == 0
