"""Quality rules for training text, applied as a short-circuit cascade.

Each rule is a Spark expression that is true for a text to reject.  ``cascade_order`` measures on a
sample how long each rule takes and how much it rejects, and puts the rules with the most
rejections per second first; ``rejected_by`` chains them so that a later rule runs only on texts
that every earlier one let through.  The order changes the cost, never the verdict.

A null text has no words, so it is rejected as too short.  Repeated rows are judged alike, an
empty table gives an empty result, and columns named like a result column are replaced by it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.corpus import let, read_table, words_of

WINDOW_WORDS = 8
SAMPLE_ROWS = 1000
SAMPLE_TEXT_CHARS = 100_000  # longer texts aren't used to order the rules
REPORTED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

Measures = Mapping[str, Column]
Rule = Callable[[Measures], Column]

# Rules every corpus must pass: enough words, and little of the text repeating itself.
BASE_RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 20,
    "repetitive": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
}

# Signs of menus, markup and shouting; the limits leave ordinary prose far below them.
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "shouting": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
}


def _repeated_words(words: Column) -> Column:
    """Words lying in a window of eight that occurs at least twice in the text."""
    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW_WORDS),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW_WORDS)]))

    def repeated_starts(w: Column) -> Column:
        by_hash = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return let(by_hash, lambda s: F.sort_array(F.filter(
            F.transform(s, lambda x, i: F.when(
                (x["h"] == F.get(s, i - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, i + 1)["h"]).eqNullSafe(True),
                x["at"])),
            lambda at: at.isNotNull())))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    found = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(
        windows(h), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(let(repeated_starts(w), covered))))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(found).cast("long")


def _worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def measures(text: Column, words: Column | None = None) -> dict[str, Column]:
    """What the rules look at, each computed from the text; ``words`` are its words, if at hand."""
    text = F.coalesce(text, F.lit(""))
    words = words_of(text) if words is None else words
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.aggregate(words, F.lit(0), lambda total, w: total + F.length(w)).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(_worded_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(words, _repeated_words),
        "n_lines": F.size(_worded_lines(text)).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
    }


def cascade_order(docs: DataFrame, rules: Mapping[str, Rule] = RULES, text: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, the one with the most rejections per second on ``sample_rows`` rows first."""
    # Collecting reads only as many partitions as hold the sample.
    rows = docs.select(F.col(text).alias("text")).where(F.length(F.coalesce("text", F.lit(""))) <= SAMPLE_TEXT_CHARS).limit(sample_rows).collect()
    sample = docs.sparkSession.createDataFrame(rows, "text string").persist()
    found = measures(F.col("text"))
    total = max(sample.count(), 1)
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.where(rule(found)).count()
        gain[name] = (rejected + 1) / (total * (time.perf_counter() - began))
    sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def rejected_by(order: list[str], rules: Mapping[str, Rule], found: Measures) -> Column:
    """The first rule in ``order`` that rejects the text, null if none does."""
    verdict = F
    for name in order:
        verdict = verdict.when(rules[name](found), F.lit(name))
    return verdict.otherwise(F.lit(None).cast("string"))


def filter_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    order = cascade_order(docs, rules, text)
    return docs.where(let(words_of(F.col(text)), lambda words: rejected_by(order, rules, measures(F.col(text), words)).isNull()))


def quality_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document with the ``REPORTED`` measures, whether a base rule fails, and the cascade's verdict.

    What only the rules look at is measured within the cascade, for texts that get as far.
    """
    order = cascade_order(docs, RULES, text)
    of_words = let(words_of(F.col(text)), lambda words: F.struct(*[
        measures(F.col(text), words)[name].alias(name) for name in ("n_words", "word_chars", "n_repeat_words")]))
    found = measures(F.col(text))
    measured = docs.withColumn("of_words", of_words).withColumns({
        name: F.col(f"of_words.{name}") if name in ("n_words", "word_chars", "n_repeat_words") else found[name] for name in REPORTED})
    found |= {name: F.col(name) for name in REPORTED}
    base_failed = BASE_RULES["too_short"](found) | BASE_RULES["repetitive"](found)
    return measured.withColumns({"base_failed": base_failed, "kept": rejected_by(order, RULES, found).isNull()}).drop("of_words")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", *REPORTED, "base_failed", "kept")
