"""Live travel times, capture rates and the trip release on small made-up traffic."""

import datetime as dt
import random

from roadwatch.operators import capture_rates as CR
from roadwatch.operators import trip_release as RL
from roadwatch.sources import tables as T
from roadwatch.streaming import feed as FD
from roadwatch.streaming import travel_times as TT

LINKS = "link_id bigint, from_monitor string, to_monitor string, length_m int"
DAY = dt.datetime(2026, 6, 27)


def made_up_feed(rng):
    """Records of four cars around midnight: many at the same second, some resent, in any order."""
    values = []
    for _ in range(60):
        time = DAY + dt.timedelta(hours=23, minutes=30, seconds=rng.randrange(0, 3600, 20))
        values.append("\t".join(["2026-06-27", f"000{rng.randint(1, 4)}", "00011", f"沪A0000{rng.randint(1, 4)}", f"{time:%Y-%m-%d %H:%M:%S}", "50", "1", "01"]))
    records = [("traffic_east", 0, n, v, DAY + dt.timedelta(seconds=rng.randrange(100))) for n, v in enumerate(values + rng.sample(values, 20))]
    rng.shuffle(records)
    return records


def test_travel_times_for_any_micro_batches(spark, scratch_dir):
    links = spark.createDataFrame([(i, f"000{a}", f"000{b}", 500) for i, (a, b) in enumerate([(1, 2), (2, 3), (3, 1), (3, 4), (4, 1), (1, 2), (2, 2)])], LINKS)
    records, feed, run = made_up_feed(random.Random(5)), f"{scratch_dir}/travel", f"{scratch_dir}/travel-run"
    paths = FD.IngestPaths(f"{run}/passages", f"{run}/quarantine", f"{run}/ck")

    def follow():
        TT.start_travel_times(FD.passage_changes(spark, paths), lambda s: links, f"{run}/times", f"{run}/tck", available_now=True).awaitTermination()

    for number, part in enumerate((records[:30], records[30:45], records[45:60], records[60:])):
        spark.createDataFrame(part, T.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{feed}/flow_messages.parquet")
        FD.start_ingest(FD.read_feed_files(spark, feed), paths, available_now=True).awaitTermination()
        if number != 1:  # the third micro-batch of the job holds two of the ingest
            follow()
    drives = TT.link_drives(FD.stored_passages(spark, paths), links).groupBy(*TT.DRIVE).count().withColumnRenamed("count", "drives")
    expected = sorted(map(tuple, TT.travel_times(drives).collect()))
    assert len(expected) > 5 and sorted(map(tuple, TT.current_travel_times(spark, f"{run}/times").collect())) == expected
    follow()
    assert sorted(map(tuple, TT.current_travel_times(spark, f"{run}/times").collect())) == expected


def passages(spark, rows):
    return spark.createDataFrame([(n, car, monitor, area, DAY + dt.timedelta(seconds=second)) for n, (car, monitor, area, second) in enumerate(rows)],
                                 "passage_id bigint, car string, monitor_id string, area_id string, action_time timestamp_ntz")


def test_capture_rates(spark):
    # Made-up roads: A-B-C is the only way from A to C; D and E both lie between C and F, and C-G has a shortcut past H.
    pairs = ["AB", "BC", "CD", "CE", "DF", "EF", "CH", "HG", "CG", "BB", "BA"]
    links = spark.createDataFrame([(i, a, b, None) for i, (a, b) in enumerate(pairs)], LINKS)
    found = {tuple(r) for r in CR.monitors_between(links).collect()}
    assert found == {("A", "B", "C"), ("B", "C", "D"), ("B", "C", "E"), ("B", "C", "H"), ("B", "C", "G")}
    rows = [("1", m, None, t) for t, m in enumerate("ABC")] + [("2", m, None, t) for t, m in enumerate("ACF")]
    rows += [("3", "A", None, 0), ("3", "C", None, 1801), ("4", "A", None, 0), ("4", "B", None, 900), ("4", "C", None, 1800), ("5", "A", None, 0), ("5", "C", None, 1800)]
    assert [tuple(r) for r in CR.monitor_capture_rates(passages(spark, rows), links).collect()] == [("B", 2, 2, 0.5)]


def test_release_hides_small_groups(spark):
    # Made-up trips: three cars from M to N in one hour, two that start elsewhere in the same area, and one without an area.
    trips = [("1", "M", "N", 8), ("2", "M", "N", 8), ("3", "M", "N", 8), ("3", "M", "N", 8), ("4", "O", "N", 8), ("5", "M", "P", 8), ("6", "O", "P", 9), ("7", "Q", "N", 8)]
    area = {"M": "a", "O": "a", "N": "b", "P": "b", "Q": None}
    rows = [(car, m, area[m], 3600 * hour + n * 4 * 86400 + 60 * (m == end)) for n, (car, start, end, hour) in enumerate(trips) for m in (start, end)]
    found = {k: {tuple(r) for r in RL.trip_release(RL.trip_ends(passages(spark, rows)), k).collect()} for k in (1, 2, 3, 9)}
    assert found[3] == {(1, "M", "N", 8, 4, 3), (3, "a", "b", None, 3, 3)}
    assert found[2] == {(1, "M", "N", 8, 4, 3), (2, "a", "b", 8, 2, 2)}
    assert sum(r[4] for r in found[1]) == len(trips) and found[9] == set()
