"""Mixing sources to target weights with a hierarchical token budget.

Documents form a tree of domain, language and source.  The total budget runs down the tree: each
node's budget is divided among its children by weight, but no child gets more than its documents
can give in ``max_epochs`` passes; what it can't use goes to its siblings, and only what all of them
together can't use goes back to the level above.  Each source then takes whole passes over its
documents, and from one more pass, in an order drawn from the seed and the pass, the prefix of
documents whose tokens come closest to the rest of the budget.

Tokens are words.  Texts without words are never taken.  A null domain, language or source
counts as ``unknown``.  Repeated rows are separate documents in the budget, and an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.corpus import read_table, words_of
from roadwatch.session import checkpoint_root

LEVELS = ["domain", "lang", "source"]

# Weight of a node among its siblings, by level and name; nodes that aren't listed weigh 1.
WEIGHTS: dict[str, dict[str, float]] = {
    "domain": {"article": 2.0},
    "lang": {"en": 2.0},
    "source": {},
}
BUDGET_SHARE = 0.5   # of all words, when no budget is given
MAX_EPOCHS = 4
ORDER_SLOTS = 4096   # parts of a pass, so that no source is put in order by a single task


def text_form(text: Column) -> Column:
    """A document's domain where none is given: a short note, an article or a long text."""
    chars = F.length(text)
    return F.when(chars < 1000, "note").when(chars < 8000, "article").otherwise("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    found = F
    for name, weight in weights.get(level, {}).items():
        found = found.when(F.col(level) == name, F.lit(float(weight)))
    return F.lit(1.0) if found is F else found.otherwise(F.lit(1.0))


def source_budgets(leaves: DataFrame, budget: Column, weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``leaves(domain, lang, source, tokens)`` with the ``budget`` of each source in tokens.

    Siblings fill up like joined vessels: those with the least room for their weight are filled
    first, and the common level of the others is the highest that the budget reaches.
    """
    nodes = leaves.where("tokens > 0").withColumns({"room": F.col("tokens") * float(max_epochs), "budget": budget.cast("double")})
    for depth, level in enumerate(LEVELS):
        path, parent = LEVELS[:depth + 1], LEVELS[:depth] or [F.lit(0)]
        children = (nodes.groupBy(*path).agg(F.sum("room").alias("node_room"), F.first("budget").alias("parent_budget"))
                    .withColumn("weight", _weight(level, weights)).where("weight > 0"))
        filling = Window.partitionBy(*parent).orderBy(F.col("node_room") / F.col("weight"), level)
        full = F.coalesce(F.sum("node_room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        others = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        filled = (children.withColumn("height", (F.col("parent_budget") - full) / others)
                  .withColumn("height", F.max("height").over(Window.partitionBy(*parent))))
        share = filled.select(*path, F.least("node_room", F.col("height") * F.col("weight")).alias("budget"))
        nodes = nodes.drop("budget").join(share, path)
    return nodes.select(*LEVELS, "tokens", "budget")


def mix_sources(docs: DataFrame, budget: int | None = None, weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = 1, domain: Column | None = None) -> DataFrame:
    """``(doc_id, domain, lang, source, n_tokens, epoch)``: a row for each time a document is taken.

    ``budget`` is in words, by default ``BUDGET_SHARE`` of all; ``domain`` is by default the text's form.
    """
    checkpoint_root(docs.sparkSession)
    levels = {"domain": text_form(F.col("text")) if domain is None else domain, "lang": F.col("lang"), "source": F.col("source")}
    sized = docs.select("doc_id", *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(k) for k, c in levels.items()],
                        F.size(words_of(F.col("text"))).cast("long").alias("n_tokens")).where("n_tokens > 0").checkpoint()
    leaves = sized.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    if budget is None:
        budget = int(BUDGET_SHARE * (leaves.agg(F.sum("tokens")).first()[0] or 0))
    plan = source_budgets(leaves, F.lit(budget), weights, max_epochs).select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("passes"),
        (F.col("budget") % F.col("tokens")).alias("rest")).checkpoint()

    # The last, partial pass: documents in seeded order, a slot of the order at a time.
    ordered = sized.join(plan, LEVELS).withColumn("place", F.xxhash64(F.lit(seed), "passes", "doc_id")).withColumn(
        "slot", F.shiftrightunsigned("place", 64 - ORDER_SLOTS.bit_length() + 1))
    before = F.sum("slot_tokens").over(Window.partitionBy(*LEVELS).orderBy("slot")) - F.col("slot_tokens")
    slots = (ordered.groupBy(*LEVELS, "slot").agg(F.sum("n_tokens").alias("slot_tokens"))
             .select(*LEVELS, "slot", before.alias("before")))
    upto = F.sum("n_tokens").over(Window.partitionBy(*LEVELS, "slot").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    taken = ordered.join(slots, [*LEVELS, "slot"]).withColumn("upto", F.col("before") + upto).withColumn(
        "copies", F.col("passes") + F.when(F.col("upto") - F.col("n_tokens") / 2 <= F.col("rest"), 1).otherwise(0))
    return taken.where("copies > 0").select(
        "doc_id", *LEVELS, "n_tokens", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("epoch"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: a row for each time, numbered by ``epoch``."""
    taken = mix_sources(docs, **options).select(F.col("doc_id").alias("_taken"), "epoch").distinct()
    docs = docs.drop("epoch")
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken"))).drop("_taken")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents taken for a training mix of half the corpus, with the pass that takes each."""
    return mix_sources(read_table(spark, folder, "documents"))
