"""Quality rules, near duplicates, decontamination and source mixing against plain computations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadwatch.llm import decontamination, mixing, quality, simhash
from roadwatch.llm.components import connected_components
from tests.llm.rows import SCHEMA, documents, odd_texts, prose


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_and_verdict(spark):
    line = prose(5, 12)
    texts = [*odd_texts(), "\n".join([line] * 9), prose(3, 100) + "\n" + prose(3, 100), "## | ** " * 30, prose(4, 80).upper(), prose(6, 19), prose(6, 20)]
    found = {r["doc_id"]: r for r in quality.quality_report(documents(spark, texts)).collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for i, text in enumerate(texts, 1):
        assert tuple(found[i][n] for n in names) == plain_measures(text), i
    kept = [i for i in found if found[i]["kept"]]
    assert kept == [5, 6, 7, len(texts)]
    assert not any(found[i]["kept"] and found[i]["base_failed"] for i in found)
    filtered = quality.filter_quality(documents(spark, texts))
    assert sorted(r["doc_id"] for r in filtered.collect()) == kept
    assert filtered.columns == documents(spark, texts).columns


def test_rule_order_never_changes_the_verdict(spark):
    docs = documents(spark, [*odd_texts(), prose(9, 50), "## | ** " * 30])
    found = quality.measures(docs["text"])
    verdicts = [[r[0] is None for r in docs.orderBy("doc_id").select(quality.rejected_by(order, quality.RULES, found)).collect()]
                for order in (list(quality.RULES), list(quality.RULES)[::-1])]
    assert verdicts[0] == verdicts[1]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components_by_hand(prints, bits):
    labels = np.arange(1, len(prints) + 1)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= bits
    while True:
        smaller = np.array([labels[row].min() for row in near])
        if (smaller == labels).all():
            return labels
        labels = smaller


def test_near_duplicates_find_every_chain(spark):
    base = prose(20, 400)
    words = base.split()
    edits = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(0, 400, 40)]
    texts = [*odd_texts(), base, *edits, base, *[prose(s, 60) for s in range(40, 60)]]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = np.array([plain_fingerprint(t) for t in texts], dtype=np.uint64)
    assert [found[i]["fingerprint"] % (1 << 64) for i in sorted(found)] == prints.tolist()
    assert [found[i]["component_id"] for i in sorted(found)] == components_by_hand(prints, simhash.MAX_BITS).tolist()
    kept = simhash.keep_one_of_each(documents(spark, texts))
    assert kept.count() == len({r["component_id"] for r in found.values()})


def test_one_row_of_each_text_stays(spark):
    # An id is repeated with its text, an id is used for two texts of which one is a copy, and ids are missing.
    texts = {1: prose(1, 90), 2: prose(2, 90), 3: prose(3, 90)}
    rows = [(1, texts[1]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (2, texts[2]), (None, texts[1]), (None, None), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame([(*row, "xx", "made up", 0) for row in rows], SCHEMA)
    kept = Counter((r["doc_id"], r["text"]) for r in simhash.keep_one_of_each(docs).collect())
    blank = [key for key in kept if key[0] in (4, 5)]
    assert kept == Counter([(1, texts[1]), (2, texts[2]), (None, texts[1]), (None, None), *blank]) and blank == [(4, None)]


@pytest.mark.parametrize("part_size", [4, 2048])
def test_links_of_a_crowded_group(spark, part_size):
    rng = np.random.default_rng(3)
    flips = [sum(1 << int(b) for b in rng.choice(64, size=rng.integers(0, 5), replace=False)) for _ in range(150)]
    prints = np.unique(np.array([0x0123456789ABCDEF ^ f for f in flips] + rng.integers(0, 1 << 63, 50).tolist(), dtype=np.uint64))
    table = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64), 1)], "id long, fingerprint long")
    linked = connected_components(simhash.fingerprint_links(table, part_size=part_size))
    found = {r["node"]: r["component"] for r in linked.collect()}
    assert [found.get(i, i) for i in range(1, len(prints) + 1)] == components_by_hand(prints, 4).tolist()


def test_keyed_fingerprints_are_not_broadcast(spark):
    """A fingerprint has a row for each choice of blocks, together far more than fit on one machine."""
    prints = spark.range(500).select("id", F.xxhash64("id").alias("fingerprint"))
    links = simhash.fingerprint_links(prints.union(prints.selectExpr("id + 1000", "fingerprint ^ 1")))
    assert {frozenset(link) for link in links.collect()} == {frozenset((i, i + 1000)) for i in range(500)}
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(edges).collect()} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
    assert connected_components(edges.where("a > 1000")).count() == 0


def plain_matches(text, items, width=10):
    def split(value):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))

    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        parts = split(item)
        for start in range(max(1, len(parts) - width + 1) if parts else 0):
            window = parts[start:start + width]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item_id)
    return len(words), len(hit), found


def test_decontamination(spark):
    item, other = prose(70, 30), prose(71, 14)
    texts = [*odd_texts()[:6], prose(72, 50) + "\n" + item, " ".join(item.split()[3:13]).upper() + "!", " ".join(item.split()[3:12]),
             other + " x " + other, f"{prose(73, 20)} mono,di {prose(74, 9)}", " ".join(item.split()[20:]), item.split()[0]]
    items = [(1, item), (2, other), (3, "Mono di"), (4, None), (5, ""), (6, item), (None, prose(75, 12)), (2, other)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_matches(documents(spark, texts), bench).withColumn(
        "hit", decontamination.words_in_matches(decontamination.F.col("matches"))).collect()
    clean = []
    for row in found:
        n_words, hit, ids = plain_matches(texts[row["doc_id"] - 1], items)
        assert (row["n_words"], row["hit"], {m["item_id"] for m in row["matches"]}) == (n_words, hit, ids), row["doc_id"]
        clean += [row["doc_id"]] * (not hit)
    whole = next(r for r in found if r["doc_id"] == 7)["matches"]
    assert {(m["item_id"], m["item_start"], m["doc_start"], m["n_words"]) for m in whole} == {(1, 0, 50, 30), (6, 0, 50, 30)}
    left = decontamination.remove_contaminated(documents(spark, texts), bench)
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(clean)
    assert decontamination.remove_contaminated(documents(spark, texts), bench.limit(0)).count() == len(texts)


def test_window_shared_by_many_items():
    shared, rest = prose(80, 12), [prose(100 + i, 5) for i in range(300)]
    bench = decontamination.benchmark_suffixes([(i, f"{shared} {end}") for i, end in enumerate(rest)])
    words = np.array([bench.vocabulary.get(w, 0) for w in decontamination.split_words(f"{shared} zzz " * 200)], dtype=np.uint32)
    at, item, start, length = decontamination.shard_matches(words, bench, every_place=False)
    assert at.tolist() == [13 * k for k in range(200)] and set(length) == {12} and set(start) == {0} and len(set(item)) == 1
    assert len(decontamination.shard_matches(words, bench)[0]) == 200 * 300


def test_benchmark_in_several_blocks(spark, monkeypatch):
    docs = documents(spark, [prose(s, 40) for s in range(6)])
    bench = spark.createDataFrame([(s, prose(s, 15)) for s in range(0, 12, 2)], "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 100)
    matches = decontamination.find_matches(docs, bench)
    found = matches.collect()
    assert {r["doc_id"]: [m["item_id"] for m in r["matches"]] for r in found} == {1: [0], 2: [], 3: [2], 4: [], 5: [4], 6: []}
    left = decontamination.remove_contaminated(docs, bench)
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 4, 6] and left.columns == docs.columns
    # The plan has one function, so the items of only one block are held.
    for table in (matches, left):
        functions = re.findall(r"\bof\(text#\d+\)#\d+", table._jdf.queryExecution().optimizedPlan().toString())
        assert len(set(functions)) == 1


def test_source_budgets_fill_siblings_first(spark):
    leaves = spark.createDataFrame([
        ("news", "en", "a", 100), ("news", "en", "b", 1000), ("news", "de", "c", 50), ("books", "en", "d", 5000)],
        "domain string, lang string, source string, tokens long")
    plan = mixing.source_budgets(leaves, mixing.F.lit(2000), {"domain": {}, "lang": {"en": 3.0}, "source": {}}, max_epochs=1)
    found = {r["source"]: round(r["budget"], 6) for r in plan.collect()}
    # News gets 1000: German can use 50 of its 250, English takes over the rest, and there "a" fills up first.
    assert found == {"a": 100, "b": 850, "c": 50, "d": 1000}
    short = mixing.source_budgets(leaves, mixing.F.lit(3000), {"domain": {}, "lang": {}, "source": {}}, max_epochs=1)
    assert {r["source"]: round(r["budget"], 6) for r in short.collect()} == {"a": 100, "b": 1000, "c": 50, "d": 1850}


def test_mix_takes_passes_and_a_prefix(spark):
    rows = [(i, prose(i, 50), "en" if i % 4 else None, "big" if i % 3 else "small", None) for i in range(400)]
    rows += [(1000, None, "en", "big", None), (1001, " ", "en", "big", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = {"source": {"small": 9.0}}
    taken = mixing.mix_sources(docs, budget=15_000, weights=weights).collect()
    words = defaultdict(int)
    for row in taken:
        words[row["lang"], row["source"]] += row["n_tokens"]
    assert abs(sum(words.values()) - 15_000) <= 4 * 25
    assert words["en", "small"] == pytest.approx(6750, abs=25) and words["unknown", "big"] == pytest.approx(15_000 / 2 - words["unknown", "small"], abs=50)
    assert {r["doc_id"] for r in taken}.isdisjoint({1000, 1001})
    per_doc = Counter(r["doc_id"] for r in taken if (r["lang"], r["source"]) == ("en", "small"))
    assert max(per_doc.values()) - min(per_doc.values()) <= 1 and len(per_doc) == 100
    again = mixing.mix_sources(docs, budget=15_000, weights=weights).collect()
    assert sorted(again) == sorted(taken)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs, budget=15_000, weights=weights).count() == len(taken)
