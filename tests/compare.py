"""Compare a Spark result with the rows of reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["monitor_flow_action", "flow_messages", "monitor_camera_info", "area_info",
          "analysis_task", "control_cars", "road_speed_limit", "road_link"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dict):
        return tuple(sorted((canon(k), canon(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return canon(value.asDict(recursive=False))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(folder, sql):
    con = duck(folder)
    rows = con.execute(sql).fetchall()
    return sorted((tuple(canon(v) for v in r) for r in rows), key=_key)


def assert_same(df, folder, sql):
    got = spark_rows(df)
    want = sql_rows(folder, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
