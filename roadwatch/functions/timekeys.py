"""Reporting keys derived from a passage time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_start(ts: Column, minutes: int = 5) -> Column:
    """Start of the half-open ``minutes``-wide bucket holding ``ts``."""
    return F.window(ts, f"{int(minutes)} minutes").start


def range_label(start: Column, minutes: int = 5) -> Column:
    """'yyyy-MM-dd HH:mm~yyyy-MM-dd HH:mm' of a bucket start and its end."""
    end = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)))
    return F.concat(F.date_format(start, "yyyy-MM-dd HH:mm"), F.lit("~"), F.date_format(end, "yyyy-MM-dd HH:mm"))


def date_hour(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd_HH")


def date_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd")


def time_minute(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMddHHmm")
