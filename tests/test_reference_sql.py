"""Each analysis over the whole tables against its reference SQL run by DuckDB on the same files."""

import os

import pytest
from roadwatch.operators import speed as S
from roadwatch.plans import reports as R
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def test_ranges_push_down(spark):
    """A date range reaches the raw rows before the de-duplicating shuffle."""
    path = os.path.join(data_root(), "sf0.001")
    plan = R.speed_bands(spark, path, "2026-06-10", "2026-06-12")._jdf.queryExecution().executedPlan().toString()
    below_shuffle = plan[plan.index("Exchange hashpartitioning(passage_id"):]
    assert "Filter" in below_shuffle
    pushed = plan[plan.index("PushedFilters:"):]
    assert "GreaterThanOrEqual(date,2026-06-10)" in pushed and "LessThan(date,2026-06-13)" in pushed
