"""Reading corpus tables, and small expressions that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def texts(column: pa.Array, rows: int = 256) -> Iterator[str]:
    """The strings of an Arrow column, null as empty, a few rows in Python at a time."""
    for start in range(0, len(column), rows):
        for value in column.slice(start, rows).to_pylist():
            yield value or ""


def batches(items: Iterable[str], chars: int = 1 << 20) -> Iterator[list[str]]:
    """Lists of consecutive texts with about ``chars`` characters each."""
    part, size = [], 0
    for text in items:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def text_batches(column: pa.Array, chars: int = 1 << 20) -> Iterator[list[str]]:
    return batches(texts(column), chars)


def within_chars(sample: DataFrame, group: str, order: list[str], chars: int, text: str = "text") -> DataFrame:
    """The first rows of each group whose texts have at most ``chars`` characters together.

    Texts longer than a twentieth of that are left out first, so that a few of them can't displace all others.
    """
    first = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    short = sample.where(F.length(text) <= chars // 20)
    return short.withColumn("chars_so_far", F.sum(F.length(text)).over(first)).where(F.col("chars_so_far") <= chars).drop("chars_so_far")


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
