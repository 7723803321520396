"""Ranked lexical search: the documents that fit each query best, by multiplying dense blocks.

A query term's weight falls with the number of documents that hold the term, and a document's impact
for a term rises with the term's occurrences and falls with the document's length.  A score is the sum
of weight times impact over the query's terms.  All of these are whole numbers.

*Blocks.*  The documents' occurrences of query terms are gathered once.  The terms are cut into tiles, and
for a block of documents each tile is one matrix product of the queries' weights and the documents'
impacts.  A tile is closed before any query's sum could reach 2^53, so that products in doubles are
exact; tiles are added up as 64-bit integers.  Each block leaves its best documents for each query with
ties decided by id, so no document that belongs to the result is lost.

Queries go to the executors in blocks of about ``BLOCK_CHARS`` characters, and each block takes one pass
over the documents.  Null texts have no terms.  A repeated document is found like any other, a null
``doc_id`` comes last among equal scores, and a repeated query is answered once.  Queries that share an
id, or have none, are answered apart.  Without documents or queries the result is empty.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.corpus import read_table, texts
from roadwatch.llm.decontamination import split_words
from roadwatch.session import checkpoint_root

TOP = 10
BLOCK_CHARS = 1 << 18
TILE_TERMS = 4096
TILE_DOCUMENTS = 1024
EXACT = 1 << 53          # whole numbers below this are exact in doubles, and so are their sums
IMPACT_SCALE = 1_000_000_000
MAX_IMPACT = 1_000_000   # an impact stays below this
LENGTH_SHARE = 75        # how much of a document's length counts, in percent
LAST_ID = (1 << 63) - 1  # stands for a null doc_id

POSTINGS = "struct<n_terms:bigint,terms:array<int>,counts:array<bigint>>"


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def postings_column(text: Column, number: dict[bytes, int]) -> Column:
    """How many terms each text has, and which of the numbered terms occur how often."""
    @F.arrow_udf(POSTINGS)
    def of(column: pa.Array) -> pa.Array:
        lengths, ends, terms, counts = [], [0], [], []
        for value in texts(column):
            words = split_words(value)
            found = Counter(filter(None, map(number.get, words)))
            lengths.append(len(words))
            terms += found.keys()
            counts += found.values()
            ends.append(len(terms))
        offsets = pa.array(ends, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["n_terms", "terms", "counts"])

    return of(text)


@dataclass
class Tile:
    """Some of the terms, and what they weigh in each query."""

    column: np.ndarray   # the tile's column of each term number, -1 for terms of other tiles
    rows: np.ndarray     # the queries, columns and values of the weights
    columns: np.ndarray
    values: np.ndarray

    def dense(self, queries: int) -> np.ndarray:
        weights = np.zeros((queries, int(self.columns.max()) + 1))
        weights[self.rows, self.columns] = self.values
        return weights


def weight_tiles(queries: list[Counter], weights: np.ndarray, tile_terms: int = TILE_TERMS) -> list[Tile]:
    """The queries' weights in tiles whose sums stay exact; a weight too large for one tile is spread over several."""
    limit = (EXACT - 1) // MAX_IMPACT
    rest = [(term, row, count * int(weights[term])) for row, query in enumerate(queries) for term, count in query.items() if weights[term] > 0]
    tiles = []
    while rest:
        sums, columns, entries, later = np.zeros(len(queries), dtype=np.int64), {}, [], []
        for term, row, weight in sorted(rest):
            part = min(weight, limit - int(sums[row])) if term in columns or len(columns) < tile_terms else 0
            if part:
                entries.append((row, columns.setdefault(term, len(columns)), part))
                sums[row] += part
            if part < weight:
                later.append((term, row, weight - part))
        column = np.full(len(weights), -1, dtype=np.int32)
        column[list(columns)] = list(columns.values())
        tiles.append(Tile(column, *np.array(entries).T))
        rest = later
    return tiles


def block_scores(tiles: list[Tile], queries: int, docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
    """Scores of every query (rows) for every document (columns) from the impacts of terms in documents."""
    total = np.zeros((queries, docs), dtype=np.int64)
    for tile in tiles:
        weights, column = tile.dense(queries), tile.column[term]
        inside = column >= 0
        impacts = np.zeros((weights.shape[1], docs))
        impacts[column[inside], doc[inside]] = impact[inside]
        total += (weights @ impacts).astype(np.int64)
    return total


def best_of(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores above 0, equal ones by the smallest id."""
    found = np.flatnonzero(scores > 0)
    if len(found) > top:
        # All that tie with the last place stay in the running.
        found = found[scores[found] >= np.partition(scores[found], -top)[-top]]
    found = found[np.lexsort((ids[found], -scores[found]))][:top]
    return scores[found], ids[found]


def _impacts(lengths: np.ndarray, counts: np.ndarray, doc: np.ndarray, documents: int, terms: int) -> np.ndarray:
    # Python's integers have no bound, which length times documents could pass.
    damping = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // terms for n in lengths.tolist()], dtype=np.int64)
    return IMPACT_SCALE * counts // (1000 * counts + 8 * damping[doc])


def _best_in_partition(tiles: list[Tile], queries: int, documents: int, terms: int, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in range(queries)]
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                ids, found = part.column("doc_id").fill_null(LAST_ID).to_numpy(), part.column("postings")
                lengths, term, count = (found.field(k) for k in range(3))
                sizes = np.diff(term.offsets.to_numpy())
                doc = np.repeat(np.arange(len(ids)), sizes)
                impact = _impacts(lengths.to_numpy(), count.flatten().to_numpy(), doc, documents, terms)
                scores = block_scores(tiles, queries, len(ids), doc, term.flatten().to_numpy(), impact)
                for row in np.flatnonzero(scores.max(axis=1, initial=0) > 0):
                    best[row] = best_of(np.append(best[row][0], scores[row]), np.append(best[row][1], ids), top)
        rows = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        scores, ids = (np.concatenate([b[k] for b in best]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), pa.array(ids, mask=ids == LAST_ID), pa.array(scores)], ["row", "doc_id", "score"])

    return search


def search(docs: DataFrame, queries: DataFrame, text: str = "text", top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the best documents for each of ``queries(query_id, text)``."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    queries = queries.select("query_id", F.coalesce("text", F.lit("")).alias("text")).distinct().checkpoint()
    # An empty query takes up room too.
    blocks = 1 + (queries.agg(F.sum(F.length("text") + 64)).first()[0] or 0) // block_chars
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()
        part = _search_block(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text")), rows, top)
        if part is not None:
            ids = spark.createDataFrame([(k, block, r["query_id"]) for k, r in enumerate(rows)], "row int, block int, query_id long")
            found.append(part.join(F.broadcast(ids), "row"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("block", "row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, rows: list, top: int) -> DataFrame | None:
    # Numbers start at 1, so that a term without one is left out.
    number: dict[bytes, int] = {}
    queries = [Counter(number.setdefault(w, len(number) + 1) for w in split_words(r["text"])) for r in rows]
    if not number:
        return None
    postings = docs.select("doc_id", postings_column(F.col("text"), number).alias("postings")).where("postings.n_terms > 0").checkpoint()
    size = postings.agg(F.count("*").alias("documents"), F.sum("postings.n_terms").alias("terms")).first()
    if not size["documents"]:
        return None
    weights = np.zeros(len(number) + 1, dtype=np.int64)
    for r in postings.select(F.explode("postings.terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = term_weight(size["documents"], r["count"])
    tiles = weight_tiles(queries, weights)
    if not tiles:
        return None
    best = _best_in_partition(tiles, len(queries), size["documents"], size["terms"], top)
    return postings.where(F.size("postings.terms") > 0).mapInArrow(best, "row int, doc_id long, score long")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that fit each benchmark item best."""
    items = read_table(spark, folder, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return search(read_table(spark, folder, "documents"), items).select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")
