"""How the sources of each language differ in the words they use.

A language's vocabulary is the terms that at least ``LEAST_DOCUMENTS`` of its documents hold.  A group is a
language's documents of one source.  Each group, and each language, gives every term of the vocabulary a
share of its occurrences, smoothed so that none is zero, and two lists of shares are compared term by
term.  The report ranks each group's other sources by their distance, and the terms that the group uses
more than its language does.  All of this is exact whole-number arithmetic.

*Two passes.*  The first counts the documents of each term exactly and keeps the frequent ones.  These are
cut into shards, each with a minimal perfect hash, which are broadcast in blocks of about ``BLOCK_BYTES``.
The second pass looks up every term of the documents and counts it in the slot that the hash gives it, in
one dense row of counts for each group; a term is counted only if it equals the key stored there.  A
vocabulary of several blocks takes one such pass for each.

Null texts, languages and sources are read as empty.  Every group takes part, also one without terms.
Repeated rows count each time.  An empty table gives an empty report.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadwatch.llm.corpus import read_table, texts
from roadwatch.llm.perfect_hash import PerfectHash, perfect_hash
from roadwatch.session import checkpoint_root

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_OF = 1_000_000_000
SHARD_TERMS = 1 << 14
BLOCK_BYTES = 64 << 20
HELD_TERMS = 1 << 18      # distinct terms that a task holds before it passes its counts on
HELD_SLOTS = 1 << 23      # dense slots, likewise
CELL_SLOTS = 1024         # slots that are compared in one go
CELL_SOURCES = 128        # and sources on either side

# Terms are runs of letters a to z and characters beyond ASCII; A to Z are lower-cased.
_TERM_BYTES = bytes(b if chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(0x80)) + bytes(range(0x80, 0x100))

Group = tuple[str, str]


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each language hold each term, in parts to be added up."""
    held: dict[str, Counter] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array([t.decode() for t in counts], pa.string()),
                                              pa.array(counts.values(), pa.int64())], ["lang", "term", "documents"])
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch.column("text"))):
            held.setdefault(lang, Counter()).update(set(terms_of(text)))
            if len(held[lang]) > HELD_TERMS or len(held) > HELD_TERMS // 1024:
                yield from passed_on()
    yield from passed_on()


def vocabulary(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, term)``: the terms that at least ``least`` of a language's documents hold."""
    counts = docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, documents long")
    return counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least).select("lang", "term")


def _hashed(shard: pa.Table) -> pa.Table:
    """One row with the perfect hash of a shard's terms."""
    found = perfect_hash([t.encode() for t in shard.column("term").to_pylist()])
    return pa.table({
        "lang": shard.column("lang").slice(0, 1), "shards": shard.column("shards").slice(0, 1), "shard": shard.column("shard").slice(0, 1),
        "n_terms": pa.array([len(shard)], pa.int32()),
        "levels": pa.array([[words.tobytes() for words in found.levels]], pa.list_(pa.binary())),
        "keys": pa.array([b" ".join(found.keys.to_pylist())], pa.binary())})


def hashed_shards(terms: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """The vocabulary in shards of about ``shard_terms`` terms, each with its perfect hash."""
    sizes = terms.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).cast("int").alias("shards"))
    placed = terms.join(F.broadcast(sizes), "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int"))
    return placed.groupBy("lang", "shard").applyInArrow(
        _hashed, "lang string, shards int, shard int, n_terms int, levels array<binary>, keys binary")


def _occurrences(block) -> callable:
    """Counts each group's terms in the slots of the broadcast hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[str, dict[int, PerfectHash]] = {}
        shards: dict[str, int] = {}
        for lang, n, shard, levels, keys in block.value:
            hashes.setdefault(lang, {})[shard] = PerfectHash([np.frombuffer(words, dtype="<u8") for words in levels], pa.array(keys.split(b" "), pa.binary()))
            shards[lang] = n
        held: dict[Group, Counter] = {}
        slots: dict[tuple[str, str, int], np.ndarray] = {}

        def into_slots() -> None:
            for (lang, source), counts in held.items():
                strings, times = list(counts), np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
                # The same shard that Spark's xxhash64 gives.
                place = np.fromiter((xxh64_intdigest(t, seed=42) for t in strings), dtype=np.uint64, count=len(strings)).view(np.int64) % shards[lang]
                for shard, known in hashes[lang].items():
                    some = np.flatnonzero(place == shard)
                    at = known.slots([strings[i] for i in some])
                    row = slots.setdefault((lang, source, shard), np.zeros(len(known.keys), dtype=np.int64))
                    row[at[at >= 0]] += times[some[at >= 0]]
            held.clear()

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), row in slots.items():
                slot = np.flatnonzero(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(slot), pa.string()), pa.array([source] * len(slot), pa.string()),
                     pa.array(np.full(len(slot), shard, dtype=np.int32)), pa.array(slot.astype(np.int32)), pa.array(row[slot])],
                    ["lang", "source", "shard", "slot", "n"])
            slots.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts(batch.column("text"))):
                if lang in hashes:
                    counts = held.setdefault((lang, source), Counter())
                    size -= len(counts)
                    counts.update(terms_of(text))
                    size += len(counts)
                if size > HELD_TERMS:
                    into_slots()
                    size = 0
                    if sum(map(len, slots.values())) > HELD_SLOTS:
                        yield from passed_on()
        into_slots()
        yield from passed_on()

    return count


def term_counts(docs: DataFrame, shards: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(lang, source, shard, slot, n)``: how often each group has the term in each slot, where it has it at all."""
    spark, parts, block, size = docs.sparkSession, [], [], 0
    sizes = shards.select("lang", "shard", (F.length("keys") + F.col("n_terms")).alias("bytes")).orderBy("lang", "shard").collect()
    for k, row in enumerate(sizes):
        block.append((row["lang"], row["shard"]))
        size += row["bytes"]
        if size >= block_bytes or k == len(sizes) - 1:
            chosen = spark.createDataFrame(block, "lang string, shard int")
            hashes = spark.sparkContext.broadcast([tuple(r) for r in shards.join(F.broadcast(chosen), ["lang", "shard"]).select(
                "lang", "shards", "shard", "levels", "keys").collect()])
            found = docs.select("lang", "source", "text").mapInArrow(_occurrences(hashes), "lang string, source string, shard int, slot int, n long")
            parts.append(found.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")).checkpoint())
            hashes.destroy()
            block, size = [], 0
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], "lang string, source string, shard int, slot int, n long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of ``total`` occurrences of ``terms`` terms, in parts of ``SHARE_OF``, rounded down, plus 1."""
    wide = [c.cast("decimal(18,0)") for c in (n + 2, total + 2 * terms)]
    return F.lit(1) + F.call_function("div", F.lit(SHARE_OF).cast("decimal(10,0)") * wide[0], wide[1])


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same for arrays, where ``total`` includes the smoothing, by long division in steps that fit 64 bits."""
    whole, rest = np.zeros(np.broadcast(n, total).shape, dtype=np.int64), n + 2
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // total, rest % total
    return 1 + whole


def _distances(cell: pa.Table) -> pa.Table:
    """Distances between the sources of one cell, over its slots."""
    sides, names = cell.column("side").to_numpy(), cell.column("source").to_pylist()
    slots, times = cell.column("slots").combine_chunks(), cell.column("times").combine_chunks()
    row = np.repeat(np.arange(len(cell)), np.diff(slots.offsets.to_numpy()))
    n = np.zeros((len(cell), cell.column("width")[0].as_py()), dtype=np.int64)
    n[row, slots.flatten().to_numpy()] = times.flatten().to_numpy()
    p = shares(n, cell.column("smoothed_total").to_numpy()[:, None])
    first, second, total = [], [], []
    same_side = cell.column("a")[0].as_py() == cell.column("b")[0].as_py()
    for k in np.flatnonzero(sides == 0):
        others = np.arange(k + 1, len(p)) if same_side else np.flatnonzero(sides == 1)
        total += ((p[k] - p[others]) ** 2 // (p[k] + p[others])).sum(axis=1).tolist()
        first += [names[k]] * len(others)
        second += [names[o] for o in others]
    return pa.table({"lang": pa.array([cell.column("lang")[0].as_py()] * len(total), pa.string()), "first": pa.array(first, pa.string()),
                     "second": pa.array(second, pa.string()), "value": pa.array(total, pa.int64())})


def source_distances(groups: DataFrame, counts: DataFrame, shards: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the distance of each group to each other source of its language."""
    spans = shards.select("lang", "shard", "n_terms", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_terms") - 1) / CELL_SLOTS).cast("int"))).alias("span"))
    spans = spans.select("lang", "shard", "span", F.least(F.lit(CELL_SLOTS), F.col("n_terms") - F.col("span") * CELL_SLOTS).cast("int").alias("width"))
    packed = counts.groupBy("lang", "source", "shard", F.floor(F.col("slot") / CELL_SLOTS).cast("int").alias("span")).agg(
        F.collect_list(F.struct((F.col("slot") % CELL_SLOTS).alias("slot"), "n")).alias("counts"))
    # A group without a term in a span still takes part there, with the share of absent terms.
    rows = groups.join(spans, "lang").join(packed, ["lang", "source", "shard", "span"], "left").select(
        "lang", "source", "shard", "span", "width", "part", "parts", (F.col("total") + 2 * F.col("terms")).alias("smoothed_total"),
        F.coalesce("counts.slot", F.array().cast("array<int>")).alias("slots"), F.coalesce("counts.n", F.array().cast("array<bigint>")).alias("times"))
    cells = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns({
        "a": F.least("part", "other"), "b": F.greatest("part", "other"), "side": (F.col("part") > F.col("other")).cast("int")}).drop("part", "parts", "other")
    sums = cells.groupBy("lang", "shard", "span", "a", "b").applyInArrow(_distances, "lang string, first string, second string, value long")
    # A cell names the two sources of a pair in the order in which it got their rows.
    once = sums.groupBy("lang", F.least("first", "second").alias("first"), F.greatest("first", "second").alias("second")).agg(F.sum("value").alias("value"))
    both = once.select("lang", F.col("first").alias("source"), F.col("second").alias("item"), "value").union(once.select("lang", "second", "first", "value"))
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item")
    return pairs.join(both, ["lang", "source", "item"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def distinctive_terms(groups: DataFrame, counts: DataFrame, shards: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: terms with a larger share in the group than in its language."""
    in_lang = F.sum("n").over(Window.partitionBy("lang", "shard", "slot"))
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    larger = counts.withColumn("lang_n", in_lang).join(groups, ["lang", "source"]).withColumns({"p": p, "q": q}).where("p > q")
    terms = shards.select("lang", "shard", F.posexplode(F.split(F.col("keys").cast("string"), " ")).alias("slot", "item"))
    return larger.join(terms, ["lang", "shard", "slot"]).select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def compare_sources(docs: DataFrame, text: str = "text", least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: of each group, its distance to other sources and its distinctive terms.

    ``part`` is ``pair`` for another source, all of which are ranked, and ``term`` for one of the ``top`` terms.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], F.col(text).alias("text"))
    shards = hashed_shards(vocabulary(docs, least)).checkpoint()
    counts = term_counts(docs, shards)
    sizes = shards.groupBy("lang").agg(F.sum("n_terms").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.groupBy("lang", "source").agg(F.count("*").alias("documents")).join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")))
    of_lang = Window.partitionBy("lang")
    groups = groups.withColumns({
        "lang_total": F.sum("total").over(of_lang), "parts": F.ceil(F.count("*").over(of_lang) / CELL_SOURCES).cast("int"),
        "part": F.floor((F.row_number().over(of_lang.orderBy("source")) - 1) / CELL_SOURCES).cast("int")}).checkpoint()
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    distances = source_distances(groups, counts, shards).withColumn("rank", F.row_number().over(order))
    terms = distinctive_terms(groups, counts, shards).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return distances.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").union(
        terms.select("lang", "source", F.lit("term"), "item", "value", "rank"))


def source_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each source of each language differs from the others, over all documents."""
    return compare_sources(read_table(spark, folder, "documents"))
