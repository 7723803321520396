"""Small hand-built tables for tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from roadwatch.sources import tables as T

# passage_id, monitor_id, camera_id, car, time, speed, road_id, area_id (all on 2024-01-01)
GOLDEN = [
    (1, "0001", "00011", "A", "08:00:00", "59", "1", "01"),
    (2, "0002", "00021", "A", "08:04:59", "60", "1", "01"),
    (3, "0003", "00031", "A", "08:05:00", "120", "2", "02"),
    (4, "0001", "00011", "A", "09:00:00", "89", "1", "01"),
    (5, "0002", "00021", "A", "09:10:00", "90", "1", "01"),
    (6, "0001", "00012", "B", "08:30:00", "119", "1", "01"),
    (7, "0003", "00031", "B", "08:40:00", "130", "2", "02"),
    (8, "0002", "00021", "C", "23:57:00", "0", "3", "01"),
    (9, "0005", "00051", "D", "10:00:00", "200", "4", "03"),
]

GOLDEN_REGISTRY = [("0001", "00011"), ("0001", "00012"), ("0002", "00021"), ("0002", "00022"),
                   ("0003", "00031"), ("0004", "00041"), ("0004", "00042")]


def raw_rows(rows, day="2024-01-01"):
    out = []
    for pid, mon, cam, car, time, speed, road, area in rows:
        received = dt.datetime.fromisoformat(f"{day} 00:00:00")
        out.append((pid, day, mon, cam, car, f"{day} {time}", speed, road, area, received))
    return out


def raw_frame(spark, rows, day="2024-01-01"):
    return spark.createDataFrame(raw_rows(rows, day), T.RAW_PASSAGE_SCHEMA)


def registry_frame(spark, rows=GOLDEN_REGISTRY):
    return spark.createDataFrame(rows, T.REGISTRY_SCHEMA)


def area_frame(spark, ids):
    return spark.createDataFrame([(a, a) for a in ids], T.AREA_SCHEMA)
