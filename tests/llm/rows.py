"""Small made-up documents that the corpus tests share."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words in lines of a dozen; the same seed gives the same text."""
    rng = random.Random(seed)
    found = ["".join(rng.choice(["ka", "lo", "mi", "ten", "sur", "ba", "ri", "no"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(found[i:i + 12]) for i in range(0, words, 12))


def documents(spark: SparkSession, texts: list[str | None], **more) -> DataFrame:
    """One document for each text, numbered from 1, with a column that no corpus job expects."""
    rows = [(i, text, "xx", "made up", None if text is None else len(text)) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'kept' AS matches")


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, repeated, very long, and text beyond the basic plane."""
    return [None, "", " \t\n", "word", prose(1, 60), prose(1, 60), prose(2, 30_000), "\U0001F600 é́ " * 30, "x" * 200_000]
