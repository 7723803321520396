"""Ranked search and the comparison of sources against plain computations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from roadwatch.llm import ranked_search, source_divergence
from roadwatch.llm.perfect_hash import perfect_hash
from tests.llm.rows import SCHEMA, documents, odd_texts, prose

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def plain_ranking(docs, queries, top=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    held = [(doc_id, len(found), Counter(found)) for doc_id, found in ((i, terms(t)) for i, t in docs) if found]
    documents_, length = len(held), sum(n for _, n, _ in held)
    holding = Counter(w for _, _, counts in held for w in counts)
    rows = []
    for query_id, text in queries:
        scores = []
        for doc_id, n, counts in held:
            m = 25 + 75 * n * documents_ // length
            score = sum(k * math.floor(1000 * math.log((2 * documents_ + 2) / (2 * holding[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                        for w, k in Counter(terms(text)).items() if counts[w])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_chars", [1 << 18, 500])
def test_ranked_search(spark, block_chars):
    texts = [*odd_texts(), *[prose(s, 40) for s in range(60)], *[prose(7, 40)] * 15, "Rare RARE word-word 42"]
    queries = [(1, "rare word 42 ka"), (2, None), (3, "?!"), (4, prose(7, 40)), (5, "lo " * 900 + "ka"), (6, "absent"), (7, prose(8, 50)), (7, prose(8, 50))]
    found = ranked_search.search(documents(spark, texts), spark.createDataFrame(queries, "query_id long, text string"), block_chars=block_chars)
    assert sorted(map(tuple, found.collect())) == plain_ranking(list(enumerate(texts, 1)), queries[:-1])


def test_ranked_search_without_rows(spark):
    docs, queries = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert ranked_search.search(docs.limit(0), queries).count() == 0 and ranked_search.search(docs, queries.limit(0)).count() == 0
    assert ranked_search.search(documents(spark, [None, ""]), queries).count() == 0


def test_tiles_keep_sums_exact():
    # The second term is repeated so often that one product of doubles couldn't hold its sum.
    queries, weights = [Counter({1: 3, 2: 10**9}), Counter({2: 1, 3: 2})], np.array([0, 40, 7001, 9], dtype=np.int64)
    for tile_terms in (1, 2, 4096):
        tiles = ranked_search.weight_tiles(queries, weights, tile_terms)
        assert len(tiles) > 1 and all(t.dense(2).sum(axis=1).max() * ranked_search.MAX_IMPACT < 2**53 for t in tiles)
        impact = np.array([999_999, 999_983, 7])
        scores = ranked_search.block_scores(tiles, 2, 2, np.array([0, 0, 1]), np.array([1, 2, 3]), impact)
        assert scores.tolist() == [[120 * 999_999 + 7001 * 10**9 * 999_983, 0], [7001 * 999_983, 18 * 7]]


def test_perfect_hash_has_a_slot_for_each_key():
    for n in (0, 1, 2, 5000):
        keys = [f"key{i}".encode() for i in range(n)]
        found = perfect_hash(keys)
        slots = found.slots([*keys, b"other", b""])
        assert sorted(slots[:n]) == list(range(n)) and slots[n:].tolist() == [-1, -1]
        assert [found.keys[int(s)].as_py() for s in slots[:n][:20]] == keys[:20]
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash([b"twice", b"twice"])


def made_up_sources():
    """Made-up documents of two languages whose sources prefer different words."""
    rng, rows = random.Random(3), []
    for i in range(300):
        lang, source = rng.choice([("xx", "a"), ("xx", "a"), ("xx", "b"), ("xx", None), ("yy", "a"), ("yy", "Á"), (None, "a")])
        words = rng.choices(["Ka", "lo", "MI", "tén", "sur9ba", "ri", "no" + str(source), f"w{i}"], weights=range(1, 9), k=rng.randint(0, 30))
        rows.append((i, " ".join(words), lang, source, None))
    return [*rows, rows[0], (900, None, "xx", "silent", None), (901, "few words", "zz", "a", None), (902, "", "zz", "b", None)]


def plain_comparison(rows, least, top):
    holding, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        holding[lang or ""].update(set(terms))
        held[lang or "", source or ""].update(terms)
    found = []
    for lang, source in held:
        kept = [t for t, n in holding[lang].items() if n >= least]
        sources = {s: held[lang, s] for k, s in held if k == lang}
        sources[None] = sum(sources.values(), Counter())  # the language as a whole

        def share(s, term):
            return 1 + 10**9 * (sources[s][term] + 2) // (sum(sources[s][t] for t in kept) + 2 * len(kept))

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        pairs = [(-sum(distance(share(source, t), share(s, t)) for t in kept), s.encode()) for s in sources if s not in (None, source)]
        terms = [(-distance(share(source, t), share(None, t)), t.encode()) for t in kept
                 if sources[source][t] and share(source, t) > share(None, t)]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


def test_sources_compared(spark):
    rows = made_up_sources()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS term", "2 AS n")
    found = source_divergence.compare_sources(docs, least=10, top=3)
    assert sorted(map(tuple, found.collect())) == plain_comparison(rows, 10, 3)
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0


def test_counts_in_several_blocks_and_cells(spark, monkeypatch):
    rows = made_up_sources()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("coalesce(lang, '') AS lang", "coalesce(source, '') AS source", "text")
    shards = source_divergence.hashed_shards(source_divergence.vocabulary(docs, 3), shard_terms=2).persist()
    assert shards.count() > 6
    parts = [source_divergence.term_counts(docs, shards, size).select("lang", "source", "shard", "slot", "n") for size in (1, 1 << 20)]
    assert sorted(map(tuple, parts[0].collect())) == sorted(map(tuple, parts[1].collect()))
    monkeypatch.setattr(source_divergence, "CELL_SOURCES", 2)
    found = source_divergence.compare_sources(spark.createDataFrame(rows, SCHEMA), least=10, top=3)
    assert sorted(map(tuple, found.collect())) == plain_comparison(rows, 10, 3)


def test_distances_for_any_order_of_sources(spark):
    """The rows of each shard list the sources in another order; a pair still has one distance."""
    groups = spark.createDataFrame([("xx", s, 0, 1, 10, 6) for s in "abc"], "lang string, source string, part int, parts int, total long, terms long")
    shards = spark.createDataFrame([("xx", k, 1) for k in range(6)], "lang string, shard int, n_terms int")
    counts = spark.createDataFrame([("xx", s, k, 0, n) for k in range(6) for n, s in enumerate("abc", k)], "lang string, source string, shard int, slot int, n long")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = source_divergence.source_distances(groups, counts, shards).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    share = {s: [1 + 10**9 * (k + n + 2) // 22 for k in range(6)] for n, s in enumerate("abc")}
    assert sorted(map(tuple, found)) == [("xx", a, b, sum((p - q) ** 2 // (p + q) for p, q in zip(share[a], share[b])))
                                         for a in "abc" for b in "abc" if a != b]


def test_shares_by_long_division():
    n, total = np.array([0, 5, 10**13]), np.array([3, 10**13, 4 * 10**13 + 7])
    assert source_divergence.shares(n, total).tolist() == [1 + 10**9 * (int(a) + 2) // int(b) for a, b in zip(n, total)]
