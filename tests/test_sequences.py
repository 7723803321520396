"""The sliced look-back equals a plain per-key ``lag``, whatever the slice width."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadwatch.operators import prepare as P
from roadwatch.operators.sequences import running_count, with_previous
from roadwatch.sources import tables as T
from tests.conftest import data_root


def test_with_previous_matches_plain_lag(spark):
    passages = P.valid_passages(T.raw_passages(spark, os.path.join(data_root(), "sf0.001")))
    # Ten-minute slices: many slices hold fewer rows than k, so rows are carried across several.
    sliced = with_previous(passages, ["car"], ["monitor_id", "passage_id"], 3,
                           slice_expr=F.window("action_time", "10 minutes").start)
    w = Window.partitionBy("car").orderBy("action_time", "passage_id")
    plain = passages.select("*", *[F.lag(c, j).over(w).alias(f"prev{j}_{c}")
                                   for j in (1, 2, 3) for c in ("monitor_id", "passage_id")])
    cols = ["passage_id"] + [f"prev{j}_{c}" for j in (1, 2, 3) for c in ("monitor_id", "passage_id")]
    assert sorted(map(tuple, sliced.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))


def test_running_count_matches_plain_sum(spark):
    passages = P.valid_passages(T.raw_passages(spark, os.path.join(data_root(), "sf0.001")))
    flagged = passages.withColumn("f", (F.col("speed") > 60).cast("int")).fillna(0, ["f"])
    got = running_count(flagged, ["car"], "f", "n", slice_expr=F.window("action_time", "1 hour").start)
    w = Window.partitionBy("car").orderBy("action_time", "passage_id").rowsBetween(Window.unboundedPreceding, 0)
    want = flagged.withColumn("n", F.sum("f").over(w).cast("int"))
    assert sorted(map(tuple, got.select("passage_id", "n").collect())) == \
        sorted(map(tuple, want.select("passage_id", "n").collect()))
