"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables.

A document's fingerprint has a bit set where more than half of its word shingles' hashes have it.
Documents are linked when their fingerprints differ in at most ``MAX_BITS`` bits.

*Candidates.*  Cut the 64 bits into seven blocks: two fingerprints that differ in four bits agree in
at least three whole blocks, so grouping by every choice of three blocks brings each such pair
together.  A group larger than ``PART_SIZE`` is cut into parts, and every two parts meet in a task
of their own.  *Pivot tables.*  Each candidate carries its Hamming distances to reference
fingerprints; by the triangle inequality, a pair whose distances to any reference differ by more
than ``MAX_BITS`` cannot be linked and is discarded.  The survivors are verified bit by bit.

Null and blank texts have fingerprint zero and are linked like any other.  Repeated rows share their
fingerprint, and documents without an id are never dropped.  An empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadwatch.llm.components import connected_components
from roadwatch.llm.corpus import read_table, texts
from roadwatch.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = 7
SAME_BLOCKS = BLOCKS - MAX_BITS
PIVOTS = 8
PART_SIZE = 2048
SMALL_GROUP = 8
PAIRS_AT_ONCE = 1 << 17


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's shingles, lower-casing A to Z; 0 for a text without words."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    if len(found) <= words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*[found[i:] for i in range(words)]))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number with the same bits."""
    @F.arrow_udf("bigint")
    def of(column: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t, words) for t in texts(column)), dtype=np.uint64, count=len(column))
        return pa.array(found.view(np.int64))

    return of(text)


def block_masks() -> list[int]:
    """For every choice of ``SAME_BLOCKS`` blocks, a mask of their bits as a signed 64-bit number."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SAME_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def pivot_distances(prints: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """The pivot table: a row for each reference fingerprint, with every fingerprint's distance to it."""
    references = np.random.default_rng(64).integers(0, 1 << 64, size=pivots, dtype=np.uint64)
    return np.bitwise_count(references[:, None] ^ prints[None, :]).astype(np.int8)


def _linked(prints: np.ndarray, table: np.ndarray, left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """Which of the pairs pass the test of every pivot and then the full comparison."""
    passed = np.arange(len(left))
    for distances in table:
        passed = passed[np.abs(distances[left[passed]] - distances[right[passed]]) <= bits]
    return passed[np.bitwise_count(prints[left[passed]] ^ prints[right[passed]]) <= bits]


def links_in_groups(prints: np.ndarray, offsets: np.ndarray, bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints in each group: enough links to connect all that are linked.

    Small groups compare every pair at once.  In larger ones a search spreads from one fingerprint
    to all it reaches and leaves one link for each, so a dense group gives no quadratic output.
    """
    table = pivot_distances(prints)
    sizes = np.diff(offsets)
    group_end = np.repeat(offsets[1:], sizes)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    left, right = [], []
    for step in range(1, SMALL_GROUP):
        a = np.flatnonzero(small & (np.arange(len(prints)) + step < group_end))
        found = _linked(prints, table, a, a + step, bits)
        left.append(a[found])
        right.append(a[found] + step)
    for group in np.flatnonzero(sizes > SMALL_GROUP):
        rest = np.arange(offsets[group], offsets[group + 1])
        frontier = rest[:0]
        while len(rest):
            if not len(frontier):
                frontier, rest = rest[:1], rest[1:]
                continue
            some = max(1, PAIRS_AT_ONCE // len(rest))
            at, frontier = frontier[:some], frontier[some:]
            a, b = np.repeat(at, len(rest)), np.tile(np.arange(len(rest)), len(at))
            found = _linked(prints, table, a, rest[b], bits)
            reached, first = np.unique(b[found], return_index=True)
            left.append(a[found[first]])
            right.append(rest[reached])
            frontier = np.concatenate([frontier, rest[reached]])
            rest = np.delete(rest, reached)
    return np.concatenate(left), np.concatenate(right)


def _links_column(members: Column, bits: int) -> Column:
    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def of(groups: pa.Array) -> pa.Array:
        flat, offsets = groups.flatten(), groups.offsets.to_numpy().astype(np.int64)
        ids, prints = (np.asarray(flat.field(k).to_numpy(zero_copy_only=False), dtype=np.int64) for k in (0, 1))
        offsets = offsets - offsets[0]
        left, right = links_in_groups(prints.view(np.uint64), offsets, bits)
        group = np.searchsorted(offsets, left, side="right") - 1
        order = np.argsort(group, kind="stable")
        pairs = pa.StructArray.from_arrays([pa.array(ids[left[order]]), pa.array(ids[right[order]])], ["a", "b"])
        ends = np.searchsorted(group[order], np.arange(len(groups) + 1))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pairs)

    return of(members)


def fingerprint_links(prints: DataFrame, bits: int = MAX_BITS, part_size: int = PART_SIZE) -> DataFrame:
    """Links ``(a, b)`` between the ids of distinct fingerprints ``prints(id, fingerprint)``.

    Following the links reaches exactly the fingerprints that chains of at most ``bits`` differing
    bits reach; ``bits`` may be at most ``MAX_BITS``, which the blocks are cut for.
    """
    if bits > MAX_BITS:
        raise ValueError(f"at most {MAX_BITS} differing bits are supported, not {bits}")
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).alias("mask")) for i, m in enumerate(block_masks())])
    keyed = prints.select("id", "fingerprint", F.explode(masks).alias("m")).select(
        "id", "fingerprint", F.col("m.choice").alias("choice"), F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("key"))
    crowded = (keyed.groupBy("choice", "key").count().where("count > 1")
               .select("choice", "key", F.ceil(F.col("count") / part_size).cast("int").alias("parts")))
    # Part p of a group meets every part q in the cell (smaller, larger).
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # Spark takes the keyed rows for as few as the fingerprints and would broadcast them, so both sides are shuffled.
    cells = keyed.hint("merge").join(crowded, ["choice", "key"]).withColumn("part", part).select(
        "choice", "key", "id", "fingerprint", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    members = (cells.groupBy("choice", "key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
               .agg(F.collect_list(F.struct("id", "fingerprint")).alias("members")).where(F.size("members") > 1))
    return members.select(F.explode(_links_column(F.col("members"), bits)).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS,
                    bits: int = MAX_BITS, more: dict[str, Column] = {}) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document; a component is named by its smallest id.

    Copies share one fingerprint, which is compared once however many documents have it.  ``more`` names
    further columns of the result.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), words).alias("fingerprint"),
                        *[value.alias(name) for name, value in more.items()]).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = connected_components(fingerprint_links(distinct, bits))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", *more)


def keep_one_of_each(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """The documents without their near duplicates: of each group, the one with the smallest ``doc_id`` stays.

    Where an id is used for several texts, each text is judged by itself, and rows that repeat both leave one.
    """
    key = ["doc_id", "_text_hash"]
    found = near_duplicates(docs, text, "doc_id", words, bits, {"_text_hash": F.xxhash64(text)})
    versions = found.where("doc_id IS NOT NULL").groupBy("component_id", *key).agg(F.count("*").alias("copies")).checkpoint()
    if versions.groupBy("doc_id").agg(F.sum("copies").alias("rows")).where("rows > 1").isEmpty():
        return docs.join(versions.where("doc_id <> component_id"), "doc_id", "left_anti").select(docs.columns)
    first = versions.where("doc_id = component_id").groupBy("component_id").agg(F.min("_text_hash").alias("first"))
    others = versions.join(first, "component_id").where("doc_id <> component_id OR _text_hash <> first")
    kept = docs.withColumn("_text_hash", F.xxhash64(text)).join(others, key, "left_anti")
    repeated = versions.where("copies > 1")
    single = kept.join(repeated, key, "left_semi").dropDuplicates(key)
    return kept.join(repeated, key, "left_anti").unionByName(single).select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
