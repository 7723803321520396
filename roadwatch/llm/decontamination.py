"""Benchmark decontamination with suffix arrays over the training text.

Documents are searched in shards.  A shard's words are numbered by the benchmark's vocabulary, its
suffixes are sorted by their first ``WINDOW_WORDS`` words, and every benchmark suffix is looked up in
that order by binary search.  Hits that continue each other are joined to the longest verbatim
matches, with their places in the document and in the benchmark item.  Suffixes that leave the
benchmark's vocabulary before its shortest window ends can match nothing and aren't sorted.

An item of fewer than ``WINDOW_WORDS`` words is searched as a whole; one without words matches
nothing.  Null texts have no words.  Repeated items count once, and one without an id is matched like any
other but not listed.  An empty
benchmark leaves every document clean, and an empty table gives an empty result.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.corpus import read_table, sha256_hex, texts
from roadwatch.session import run_folder

WINDOW_WORDS = 10
SHARD_WORDS = 1 << 20
BLOCK_CHARS = 8 << 20
NO_ID = -(1 << 63)  # stands for a null item_id, which the matches show as null

# Words are runs of digits, letters a to z and characters beyond ASCII; A to Z are lower-cased.
_WORD_BYTES = bytes(
    b if chr(b).isdigit() or chr(b).islower() or b >= 0x80 else b + 32 if chr(b).isupper() else 32
    for b in range(0x80)) + bytes(range(0x80, 0x100))

MATCH = "struct<item_id:bigint,item_start:int,doc_start:int,n_words:int>"


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


@dataclass
class Suffixes:
    """The benchmark's suffixes, each cut to a window: distinct keys and where each key occurs."""

    vocabulary: dict[bytes, int]
    lows: np.ndarray     # smallest shard suffix that begins with the key
    highs: np.ndarray    # largest such suffix
    first: np.ndarray    # occurrences of key k: places[first[k]:first[k + 1]]
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray  # words in key k
    shortest: int
    width: int


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def benchmark_suffixes(items: list[tuple[int, str]], width: int = WINDOW_WORDS) -> Suffixes | None:
    """Sorted windows of the items; None if no item has a word."""
    vocabulary: dict[bytes, int] = {}
    numbers, ids, sizes = array("I"), [], []
    for item_id, text in items:
        words = split_words(text or "")
        if words:
            # Numbers start at 1; 0 stands for a word that no item has, and for the end of a text.
            numbers.extend(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words)
            numbers.extend([0] * max(0, width - len(words)))
            ids.append(item_id)
            sizes.append(max(width, len(words)))
    if not ids:
        return None
    item, start = _spread(np.array(sizes) - width + 1)
    first_word = (np.cumsum(sizes) - sizes)[item] + start
    rows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(numbers, dtype=np.uint32), width)[first_word]
    keys, where, key = np.unique(_keys(rows), return_index=True, return_inverse=True)
    windows, order = rows[where], np.argsort(key, kind="stable")
    lengths = (windows > 0).sum(axis=1)
    return Suffixes(vocabulary, keys, _keys(np.where(windows > 0, windows, 0xFFFFFFFF)), np.searchsorted(key[order], np.arange(len(keys) + 1)),
                    np.array(ids, dtype=np.int64)[item[order]], start[order], lengths, int(lengths.min()), width)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` rows of each entry: the entry of every row, and the row's number within it."""
    entry = np.repeat(np.arange(len(counts)), counts)
    return entry, np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts)


def shard_matches(words: np.ndarray, bench: Suffixes, every_place: bool = True) -> tuple[np.ndarray, ...]:
    """Longest matches in a shard of word numbers as (doc_start, item, item_start, length), by place.

    Of a window that occurs at several places of the benchmark, only the first counts unless ``every_place``.
    """
    # Words of the vocabulary from each place on, up to the next unknown word.
    unknown = np.append(np.flatnonzero(words == 0), len(words))
    known = unknown[np.searchsorted(unknown, np.arange(len(words)))] - np.arange(len(words))
    suffixes = np.flatnonzero(known >= bench.shortest)
    padded = np.append(words, np.zeros(bench.width, dtype=words.dtype))
    rows = padded[suffixes[:, None] + np.arange(bench.width)]
    rows[np.arange(bench.width) >= known[suffixes][:, None]] = 0
    keys = _keys(rows)
    order = np.argsort(keys, kind="stable")
    suffix_array, keys = suffixes[order], keys[order]

    low = np.searchsorted(keys, bench.lows, side="left")
    high = np.searchsorted(keys, bench.highs, side="right")
    window, nth = _spread(high - low)
    at = suffix_array[low[window] + nth]
    places = np.diff(bench.first) if every_place else np.ones(len(bench.lows), dtype=np.int64)
    hit, nth = _spread(places[window])
    place = bench.first[window[hit]] + nth
    at, item, start, length = at[hit], bench.items[place], bench.starts[place], bench.lengths[window[hit]]

    # Hits one word further on in both texts continue each other.
    order = np.lexsort((at, at - start, item))
    at, item, start, length = at[order], item[order], start[order], length[order]
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (start[1:] != start[:-1] + 1)
    heads = np.flatnonzero(fresh)
    length = length[heads] + np.diff(np.append(heads, len(at))) - 1
    order = np.lexsort((start[heads], item[heads], at[heads]))
    return at[heads][order], item[heads][order], start[heads][order], length[order]


def _matches_column(text: Column, items: Broadcast, width: int, every_place: bool) -> Column:
    """``struct<n_words, matches>`` of each text."""
    @F.arrow_udf(f"struct<n_words:bigint,matches:array<{MATCH}>>")
    def of(column: pa.Array) -> pa.Array:
        bench = _prepared(items.value, width)
        number = bench.vocabulary.get if bench else (lambda word, none: none)
        counts, found, shard, offsets = [], [], [], [0]

        def search() -> None:
            at, item, start, length = shard_matches(np.concatenate(shard), bench, every_place)
            doc = np.searchsorted(offsets, at, side="right") - 1
            found.append((doc + len(counts) - len(offsets) + 1, item, start, at - np.array(offsets)[doc], length))
            shard.clear()
            offsets[:] = [0]

        for text in texts(column):
            words = split_words(text)
            counts.append(len(words))
            if bench:
                # A 0 after each document keeps matches from running into the next.
                shard.append(np.fromiter((number(w, 0) for w in words + [b""]), dtype=np.uint32, count=len(words) + 1))
                offsets.append(offsets[-1] + len(words) + 1)
                if offsets[-1] >= SHARD_WORDS:
                    search()
        if shard:
            search()
        doc, item, start, at, length = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, dtype=np.int64)] * 5
        matches = pa.StructArray.from_arrays(
            [pa.array(item, mask=item == NO_ID), *(pa.array(x.astype(np.int32)) for x in (start, at, length))],
            ["item_id", "item_start", "doc_start", "n_words"])
        ends = np.searchsorted(doc, np.arange(len(column) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), matches)], ["n_words", "matches"])

    return of(text)


_last: list = [None, None]


def _prepared(items: list[tuple[int, str]], width: int) -> Suffixes | None:
    """The suffixes of a block, built once in each Python worker, which keeps the broadcast block between tasks."""
    if _last[0] is not items:
        _last[:] = items, benchmark_suffixes(items, width)
    return _last[1]


def _search_blocks(docs: DataFrame, benchmark: DataFrame, text: str, width: int,
                   keep: Callable[[DataFrame, Column, bool], DataFrame], every_place: bool = True) -> DataFrame:
    """``docs`` after ``keep(docs, found, first)`` for each block of the benchmark.

    The items go to the executors in blocks of about ``BLOCK_CHARS`` characters.  Each block's outcome is
    written to the shared checkpoint folder before the next block is read, so the Spark driver never
    holds more than one.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    folder = run_folder(docs.sparkSession, "benchmark_matches") if blocks > 1 else None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(NO_ID if r["item_id"] is None else r["item_id"], r["text"]) for r in part.toLocalIterator()]
        docs = keep(docs, _matches_column(F.col(text), docs.sparkSession.sparkContext.broadcast(rows), width, every_place), block == 0)
        del rows
        if block < blocks - 1:
            docs.write.parquet(f"{folder}/{block}")
            docs = docs.sparkSession.read.schema(docs.schema).parquet(f"{folder}/{block}")
    return docs


def find_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words`` of the text and ``matches``, its longest verbatim matches with benchmark items."""
    return _search_blocks(docs, benchmark, text, width, lambda some, found, first: some.withColumns({
        "n_words": found["n_words"], "matches": found["matches"] if first else F.concat("matches", found["matches"])}))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window of words with a benchmark item, with their columns unchanged.

    One place of the benchmark is enough to remove a document, so a window that many items share costs no more than others.
    """
    return _search_blocks(docs, benchmark, text, width, lambda some, found, first: some.where(F.size(found["matches"]) == 0), every_place=False)


def words_in_matches(matches: Column) -> Column:
    """How many of the document's words lie in a match, each counted once."""
    by_place = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_start"].cast("long").alias("start"), (m["doc_start"] + m["n_words"]).cast("long").alias("end"))))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(by_place, none, lambda done, m: F.struct(
        F.greatest(done["end"], m["end"]).alias("end"),
        (done["total"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], done["end"]))).alias("total")),
        lambda done: done["total"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words found in benchmark items, and a digest of the items concerned."""
    found = find_matches(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"].cast("string")))))
    hit = found.select("doc_id", "n_words", words_in_matches(F.col("matches")).alias("n_hit"), items.alias("items"))
    return hit.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      sha256_hex(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
