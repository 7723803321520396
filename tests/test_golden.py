"""Hand-checked cases on a nine-passage fixture and on edge cases of each analysis."""

from pyspark.sql import functions as F
from roadwatch.operators import funnel as FU
from roadwatch.operators import health as H
from roadwatch.operators import prepare as P
from roadwatch.operators import roads as RD
from roadwatch.operators import sampling as SA
from roadwatch.operators import speed as S
from roadwatch.operators import trajectories as TJ
from tests import fixtures as FX


def _valid(spark, rows=FX.GOLDEN):
    return P.valid_passages(FX.raw_frame(spark, rows))


def test_health_summary(spark):
    health = H.monitor_health(_valid(spark), FX.registry_frame(spark))
    row = H.health_summary(health).first()
    assert (row.normal_monitor_count, row.normal_camera_count, row.abnormal_monitor_count,
            row.abnormal_camera_count) == (2, 4, 2, 3)
    assert row.abnormal_monitor_camera_infos == "0002:00022~0004:00041,00042"
    by_id = {r.monitor_id: r for r in health.collect()}
    assert "0005" not in by_id
    assert by_id["0004"].car_count == 0 and by_id["0004"].normal_cameras == []


def test_health_compares_sets_and_ignores_repeats(spark):
    registry = FX.registry_frame(spark, FX.GOLDEN_REGISTRY + [("0001", "00011"), ("0003", "00099")])
    rows = FX.GOLDEN + [(10, "0003", "00032", "E", "11:00:00", "50", "2", "02")]
    by_id = {r.monitor_id: r for r in H.monitor_health(_valid(spark, rows), registry).collect()}
    # 0003 saw one registered and one unregistered camera: same count as registered, still abnormal.
    assert by_id["0003"].is_normal is False
    assert by_id["0003"].unregistered_ids == ["00032"]
    assert by_id["0001"].is_normal is True


def test_top_monitors(spark):
    top = H.top_monitors(_valid(spark), FX.registry_frame(spark), 5).collect()
    assert [(r.monitor_id, r.car_count, r.rank) for r in top] == [("0001", 3, 1), ("0002", 3, 2), ("0003", 2, 3)]


def test_speed_bands_and_ranking(spark):
    bands = S.speed_bands(_valid(spark))
    got = {r.monitor_id: (r.low, r.normal, r.medium, r.high) for r in bands.collect()}
    assert got == {"0001": (1, 1, 1, 0), "0002": (1, 1, 1, 0), "0003": (0, 0, 0, 2), "0005": (0, 0, 0, 1)}
    order = [r.monitor_id for r in S.top_speeding_monitors(bands, 5).collect()]
    assert order == ["0003", "0005", "0001", "0002"]


def test_speed_edge_values(spark):
    rows = [(1, "0001", "00011", "A", "08:00:00", "-1", "1", "01"),
            (2, "0001", "00011", "B", "08:00:00", "err", "1", "01"),
            (3, "0001", "00011", "C", "08:00:00", "", "1", "01"),
            (4, "0001", "00011", "D", "08:00:00", "120", "1", "01")]
    r = S.speed_bands(_valid(spark, rows)).first()
    assert (r.low, r.normal, r.medium, r.high) == (0, 0, 0, 1)
    fastest = S.fastest_passages(_valid(spark, rows), spark.createDataFrame([("0001",)], "monitor_id string"), 10)
    # Non-numeric and empty speeds are NULL and never ranked; -1 is a known (if odd) value.
    assert [(x.passage_id, x.rank) for x in fastest.orderBy("rank").collect()] == [(4, 1), (1, 2)]


def test_area_road_flow_and_levels(spark):
    flow = RD.area_road_flow(_valid(spark), FX.area_frame(spark, ["01", "02", "03"]))
    row = flow.where((F.col("area_name") == "01") & (F.col("road_id") == "1")).first()
    assert row.car_count == 5 and row.monitor_infos == {"0001": 3, "0002": 2}
    salted = RD.area_road_flow_salted(_valid(spark), FX.area_frame(spark, ["01", "02", "03"]), 3)
    assert sorted(map(str, flow.collect())) == sorted(map(str, salted.collect()))
    levels = spark.createDataFrame([("x", str(c), c, {}) for c in (150, 151, 160, 161, 170, 171)],
                                   "area_name string, road_id string, car_count bigint, monitor_infos map<string,bigint>")
    got = {r.car_count: r.flow_level for r in RD.area_top_roads(levels, 10).collect()}
    assert got == {150: "D LEVEL", 151: "C LEVEL", 160: "C LEVEL", 161: "B LEVEL", 170: "B LEVEL", 171: "A LEVEL"}


def test_cohort_tracks(spark):
    tracks = {r.car: r.track for r in TJ.cohort_trajectories(_valid(spark), "0001").collect()}
    assert tracks == {"A": "0001->0002->0003->0001->0002", "B": "0001->0003"}


def test_route_funnel(spark):
    counts = FU.route_prefix_counts(_valid(spark), "0001,0002,0003").orderBy("step").collect()
    assert [r.matches for r in counts] == [3, 2, 1]
    conv = FU.route_conversion(FU.route_prefix_counts(_valid(spark), "0001,0002,0003")).orderBy("step").collect()
    assert [r.rate for r in conv] == [0.67, 0.5]


def test_route_overlaps_and_whole_ids(spark):
    rows = [(i, m, "00001", "A", f"08:0{i}:00", "50", "1", "01") for i, m in enumerate(["1", "1", "1", "11"], 1)]
    rows = [(p, m.zfill(4) if len(m) < 4 else m, c, car, t, s, r, a) for p, m, c, car, t, s, r, a in rows]
    counts = [r.matches for r in FU.route_prefix_counts(_valid(spark, rows), "0001,0001").orderBy("step").collect()]
    assert counts == [3, 2]
    assert [r.matches for r in FU.route_prefix_counts(_valid(spark, rows), "0011").collect()] == [1]


def test_half_up_rate(spark):
    counts = spark.createDataFrame([(1, "a", 200), (2, "a,b", 29), (3, "a,b,c", 0), (4, "a,b,c,d", 0)],
                                   "step int, prefix string, matches bigint")
    got = {r.step: r.rate for r in FU.route_conversion(counts).collect()}
    assert got == {2: 0.15, 3: 0.0}


def test_hourly_cars_and_quotas(spark):
    hourly = SA.hourly_distinct_cars(_valid(spark))
    assert {(r.hour, r.cars) for r in hourly.collect()} == {(8, 2), (9, 1), (10, 1), (23, 1)}
    quotas = {r.hour: r.quota for r in SA.sample_quotas(hourly, 3).collect()}
    assert quotas == {8: 1, 9: 0, 10: 0, 23: 0}


def test_sample_is_exact_and_seeded(spark):
    rows = [(i, "0001", "00011", f"C{i:03d}", f"08:{i % 60:02d}:00", "50", "1", "01") for i in range(1, 41)]
    rows += [(100 + i, "0002", "00021", f"C{i:03d}", f"09:{i % 60:02d}:00", "50", "1", "01") for i in range(1, 11)]
    passages = _valid(spark, rows)
    quotas = {r.hour: r.quota for r in SA.sample_quotas(SA.hourly_distinct_cars(passages), 25).collect()}
    sample = SA.stratified_car_sample(passages, 25, seed=3, buckets=4)
    per_hour = {}
    for r in sample.collect():
        per_hour[int(r.date_hour[-2:])] = per_hour.get(int(r.date_hour[-2:]), 0) + 1
    assert per_hour == {h: q for h, q in quotas.items() if q > 0}
    again = SA.stratified_car_sample(passages, 25, seed=3, buckets=16)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


def test_time_rollover_and_gaps(spark):
    rows = [(1, "0001", "00011", "A", "23:59:59", "50", "1", "01"),
            (2, "0002", "00021", "A", "24:00:00", "50", "1", "01"),
            (3, "0003", "00031", "A", "24:00:00", "50", "1", "01"),
            (4, "0003", "00031", "A", "48:00:00", "50", "1", "01")]
    valid = _valid(spark, rows)
    assert valid.count() == 3
    gaps = {r.passage_id: (r.prev_monitor_id, r.gap_seconds, r.is_after_prev) for r in TJ.passage_gaps(valid).collect()}
    assert gaps == {1: (None, None, None), 2: ("0001", 1, True), 3: ("0002", 0, False)}
    row = valid.where("passage_id = 2").first()
    assert str(row.action_time) == "2024-01-02 00:00:00" and str(row.date) == "2024-01-01"


def test_double_captures(spark):
    rows = [(1, "0001", "00011", "A", "08:00:00", "50", "1", "01"),
            (2, "0001", "00012", "A", "08:00:01", "50", "1", "01"),
            (3, "0001", "00011", "A", "08:00:02", "50", "1", "01"),
            (4, "0001", "00011", "A", "08:00:04", "50", "1", "01"),
            (5, "0002", "00021", "A", "08:00:01", "50", "1", "01")]
    kept = sorted(r.passage_id for r in P.dedup_double_captures(_valid(spark, rows)).collect())
    assert kept == [1, 4, 5]


def test_normalize_odd_rows(spark):
    rows = [(1, " 7 ", "731", "未识别", "08:00:00", "12", "1", "3"),
            (1, " 7 ", "731", "未识别", "08:00:00", "12", "1", "3"),
            (2, "7", "731", "P", "bad", "x", " 2 ", "03")]
    norm = {r.passage_id: r for r in P.normalize_passages(FX.raw_frame(spark, rows)).collect()}
    assert len(norm) == 2
    assert (norm[1].monitor_id, norm[1].camera_id, norm[1].area_id, norm[1].car) == ("0007", "00731", "03", None)
    assert norm[1].is_valid is False and norm[2].is_valid is False
    assert norm[2].speed is None and norm[2].road_id == "2"
    reasons = {r.passage_id: r.reason for r in P.quarantine_invalid_passages(FX.raw_frame(spark, rows)).collect()}
    assert reasons == {1: "no_car", 2: "bad_time"}


def test_filters(spark):
    from roadwatch.operators import filters as FL
    valid = _valid(spark)
    plates = spark.createDataFrame([("A",), ("A",), ("D",)], "car string")
    assert FL.filter_cars(valid, plates).count() == 6
    assert FL.filter_area(valid, "02").count() == 2
    assert FL.filter_monitors(valid, ["0001", "0005"], "2024-01-01", "2024-01-01").count() == 4
    assert FL.filter_date_range(valid, "2024-01-02").count() == 0
    assert FL.filter_date_range(valid, columns=["car"]).columns == ["car"]
