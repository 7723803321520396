"""Packed text records: ``key=value`` pairs joined by pipes, and ``id=count`` frequency lists.

These are the formats the project's result fields are stored in.  All helpers are built-in
column expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(packed: Column) -> Column:
    """The pipe-separated tokens of a packed record, in order."""
    return F.split(packed, r"\|", -1)


def kv_pairs(packed: Column) -> Column:
    """Tokens that split on '=' into exactly two parts, as structs (key, value), in order."""
    parts = F.transform(tokens(packed), lambda t: F.split(t, "=", -1))
    pairs = F.filter(parts, lambda p: F.size(p) == 2)
    return F.transform(pairs, lambda p: F.struct(p[0].alias("key"), p[1].alias("value")))


def map_of_pairs(pairs: Column) -> Column:
    """Map of ``kv_pairs``; the last pair of a repeated key wins."""
    # The array of one struct holds both arrays, so that they aren't made anew for every pair.
    both = F.array(F.struct(pairs.alias("pairs"), F.reverse(pairs["key"]).alias("later_first")))
    # A pair stays if its key is found first, from the end, at the pair's own place.
    last = F.transform(both, lambda r: F.filter(
        r["pairs"], lambda p, i: F.array_position(r["later_first"], p["key"]) == F.size(r["later_first"]) - i))[0]
    return F.map_from_entries(last)


def first_of_pairs(pairs: Column, key: str) -> Column:
    """Value of the first of ``kv_pairs`` with ``key``, NULL when there is none."""
    return F.get(pairs["value"], (F.array_position(pairs["key"], key) - 1).cast("int"))


def kv_map(packed: Column) -> Column:
    """Map of a packed record's counting tokens; the last token of a repeated key wins."""
    return map_of_pairs(kv_pairs(packed))


def kv_first(packed: Column, key: str) -> Column:
    """Value of the first counting token with ``key``, NULL when there is none."""
    return first_of_pairs(kv_pairs(packed), key)


def kv_set(packed: Column, key: str, value: str) -> Column:
    """Set every counting token of ``key`` to ``value``; other tokens stay unchanged, in order.

    A key that is absent is never added.
    """
    # A whole token, between pipes or the ends of the text, with a single '='.
    token = rf"(?<![^|]){re.escape(key)}=[^|=]*+(?![^|])"
    return F.regexp_replace(packed, token, re.sub(r"([\\$])", r"\\\1", f"{key}={value}"))


def pack_counts(entries: Column) -> Column:
    """Pack an array of (id, n) structs as 'id=n' joined by '|', a count of 1 written as the bare id."""
    return F.array_join(F.transform(entries, lambda e: F.when(
        e["n"] == 1, e["id"]).otherwise(F.concat(e["id"], F.lit("="), e["n"].cast("string")))), "|")


def unpack_counts(packed: Column) -> Column:
    """Array of (id, n) structs from a packed frequency list; a bare id weighs 1."""
    def entry(t):
        parts = F.split(t, "=", -1)
        return F.struct(parts[0].alias("id"),
                        F.when(F.size(parts) == 2, parts[1].cast("bigint")).otherwise(F.lit(1).cast("bigint"))
                        .alias("n"))
    return F.transform(F.filter(tokens(packed), lambda t: t != ""), entry)
