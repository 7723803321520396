"""From raw documents to a training mix: filter, de-duplicate, decontaminate, mask and mix.

``run(spark, folder)`` applies the stages to the folder's ``documents``.  Each stage's result is
written to the shared checkpoint folder and read again by the next, so a failed run can be looked
into and no stage is computed twice.  ``source_report`` tells how many documents of each source and
language every stage rejects, and why.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import decontamination, mixing, quality, secret_scan, simhash
from roadwatch.llm.corpus import read_table
from roadwatch.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a quality rule rejects go."""
    return quality.filter_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return simhash.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item go."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Credentials are masked in the text; every document stays."""
    return secret_scan.remove_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are taken by the target weights, with the pass that takes each."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_masking),
    ("mixing sources", source_mix),
]


# Why a stage rejects a document that it doesn't pass on.
REASONS = {
    "quality rules": lambda docs: quality.rejected_by(list(quality.RULES), quality.RULES, quality.measures(docs["text"])),
    "near duplicates": lambda docs: F.lit("near duplicate of a kept document"),
    "benchmark decontamination": lambda docs: F.lit("passage of a benchmark item"),
    "secret scans": lambda docs: F.lit("secret"),
    "mixing sources": lambda docs: F.lit("beyond the source's budget"),
}


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Name, input and result of each stage, as soon as the result is stored in ``folder``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        yield name, before, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the folder's documents."""
    *_, (_, _, mix) = run_stages(spark, sf_dir, run_folder(spark, "corpus_pipeline"))
    return mix


def rejection_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(doc_id, number, stage, reason)`` for each document that a stage rejects, stored beside the stages' results."""
    folder = run_folder(spark, "corpus_pipeline")
    for number, (name, before, after) in enumerate(run_stages(spark, sf_dir, folder)):
        lost = before.join(after.select("doc_id").distinct(), "doc_id", "left_anti")
        (lost.select("doc_id", F.lit(number).alias("number"), F.lit(name).alias("stage"), REASONS[name](lost).alias("reason"))
         .write.mode("append").parquet(f"{folder}/rejected"))
    return spark.read.parquet(f"{folder}/rejected")


def source_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source and language: documents that enter the pipeline, reach its end, and are rejected at each stage and why."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "lang")
    counts = docs.join(rejection_log(spark, sf_dir), "doc_id", "left").groupBy("source", "lang", "number", "stage", "reason").agg(F.count("*").alias("documents"))
    entry = F.when(F.col("stage").isNotNull(), F.struct("number", "reason", "stage", "documents"))
    return counts.groupBy("source", "lang").agg(
        F.sum("documents").alias("documents_in"), F.coalesce(F.sum(F.when(F.col("stage").isNull(), F.col("documents"))), F.lit(0)).alias("kept"),
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: F.struct(e["stage"].alias("stage"), e["reason"].alias("reason"), e["documents"].alias("documents")))
        .alias("rejected"))
