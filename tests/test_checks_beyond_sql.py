"""Analyses without reference SQL, checked against brute force, exact counts or round trips."""

import collections
import os

import numpy as np
from pyspark.sql import functions as F

from roadwatch.functions import packed as K
from roadwatch.operators import prepare as P
from roadwatch.operators import records as RC
from roadwatch.operators import roads as RD
from roadwatch.operators import sampling as SA
from roadwatch.operators import speed as S
from roadwatch.operators import traffic as TR
from roadwatch.sources import results as RS
from roadwatch.sources import tables as T
from roadwatch.sources import text as TX
from tests import fixtures as FX
from tests.conftest import data_root


def _valid(spark, folder="sf0.01"):
    return P.valid_passages(T.raw_passages(spark, os.path.join(data_root(), folder)))


def test_approx_distinct_within_bounds(spark):
    passages = _valid(spark)
    approx = TR.approx_distinct_cars_monitor_day(passages).collect()
    exact = {(r.date, r.monitor_id): r.cars for r in TR.daily_monitor_traffic(passages).collect()}
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.date, r.monitor_id)]
        assert r.approx_cars == float(int(r.approx_cars))
        if e < 100:
            assert r.approx_cars == e
        assert abs(r.approx_cars - e) <= 0.10 * e
    hourly = {(r.date, r.hour): r.cars for r in SA.hourly_distinct_cars(passages).collect()}
    for r in SA.approx_hourly_distinct_cars(passages).collect():
        e = hourly[(r.date, r.hour)]
        assert (r.approx_cars == e) if e < 100 else abs(r.approx_cars - e) <= 0.10 * e


def test_speed_quantiles_rank_error(spark):
    passages = _valid(spark)
    speeds = collections.defaultdict(list)
    for r in passages.where(F.col("speed") >= 0).select("monitor_id", "speed").collect():
        speeds[r.monitor_id].append(r.speed)
    for r in S.monitor_speed_quantiles(passages).collect():
        values = np.array(speeds[r.monitor_id])
        assert r.n == len(values)
        assert r.p50 <= r.p85 <= r.p95
        for q, v in ((0.5, r.p50), (0.85, r.p85), (0.95, r.p95)):
            assert v in values
            assert (values <= v).sum() >= (q - 0.01) * len(values)
            assert (values >= v).sum() >= (1 - q - 0.01) * len(values)


def counted_passages(spark):
    """Made-up passages of one car on a loop of three monitors, and how many rows of them were read so far."""
    rows = [(k, f"000{k % 3 + 1}", "00001", "A", f"{k % 3 + k // 9:02d}:{k:02d}:00", "50", "1", "01") for k in range(20)]
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    passages = P.valid_passages(FX.raw_frame(spark, rows))
    return passages.mapInArrow(count, passages.schema), read


def test_packed_records(spark):
    # Made-up packed records with repeated keys and junk tokens.
    df = spark.createDataFrame([(1, "monitorId=0001|speed=5|junk|speed=7|a=b=c"), (2, "car=X")],
                               "passage_id bigint, packed string")
    got = {r.passage_id: r for r in RC.unpack_kv_records(df).collect()}
    assert got[1].fields == {"monitorId": "0001", "speed": "7"}
    assert got[1].speed_first == "5" and got[1].monitor_id == "0001"
    assert got[1].repacked == "monitorId=0001|speed=0|junk|speed=0|a=b=c"
    assert got[2].speed_first is None and got[2].repacked == "car=X"
    counts = spark.createDataFrame([("x", "1", 3, "0001=2|0002"), ("x", "1", 2, "0001|0003")],
                                   "area_name string, road_id string, car_count bigint, monitor_infos string")
    merged = RD.merge_monitor_counts(counts, ["area_name", "road_id"]).first()
    assert merged.car_count == 5 and merged.monitor_infos == {"0001": 3, "0002": 1, "0003": 1}
    packed = spark.range(1).select(K.pack_counts(F.array(
        F.struct(F.lit("a").alias("id"), F.lit(1).alias("n")),
        F.struct(F.lit("b").alias("id"), F.lit(4).alias("n")))).alias("p")).first().p
    assert packed == "a|b=4"


def test_tsv_round_trip_and_result_reruns(spark, scratch_dir):
    raw = FX.raw_frame(spark, FX.GOLDEN)
    TX.write_tsv(raw.drop("received_at"), f"{scratch_dir}/tsv")
    back = TX.read_passage_tsv(spark, f"{scratch_dir}/tsv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.drop("received_at").collect()))
    flow = RD.area_road_flow(P.valid_passages(raw), FX.area_frame(spark, ["01", "02", "03"]))
    for task in (1, 2, 1):
        RS.write_task_results(flow, task, "flow", f"{scratch_dir}/results")
    stored = RS.read_task_results(spark, "flow", f"{scratch_dir}/results")
    assert stored.count() == 2 * flow.count()
    assert stored.groupBy("task_id").count().where("count != %d" % flow.count()).count() == 0
