"""The corpus pipeline over a small made-up folder."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import SCHEMA, odd_texts, prose


def write_folder(spark, path, rows, items):
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'extra' AS epoch", "doc_id AS component_id", "array(1) AS matches")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")


def test_each_stage_takes_effect(spark, scratch_dir):
    item = prose(900, 20)
    # Made up: the last text holds a password that opens nothing.
    texts = {i: prose(i, 300) for i in range(40)}
    texts |= {100: texts[3], 101: texts[4] + " more", 102: prose(102, 80) + "\n" + item, 103: "too short", 104: "## | ** " * 50,
              105: prose(105, 300) + " password=made-up-1"}
    rows = [(i, text, ["aa", "bb", None][i % 3], f"s{i % 2}", len(text)) for i, text in texts.items()]
    rows += [(200 + i, text, None, None, None) for i, text in enumerate(odd_texts())]
    path = f"{scratch_dir}/pipeline-folder"
    write_folder(spark, path, rows, [(1, item), (None, None)])
    docs, left = corpus_pipeline.read_table(spark, path, "documents"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path).persist()
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
    kept, single, clean, masked, mixed = left
    # Of the odd texts only the two equal ones and the very long one are prose.
    assert kept == set(range(40)) | {100, 101, 102, 105} | {204, 205, 206}
    assert single == kept - {100, 101, 205} and clean == single - {102} and masked == clean
    assert mixed and mixed < clean


def test_report_accounts_for_every_document(spark, scratch_dir):
    path, item = f"{scratch_dir}/pipeline-report", prose(900, 20)
    texts = [*[prose(i, 300) for i in range(30)], prose(3, 300), "too short", None, prose(40, 80) + "\n" + item]
    rows = [(i, text, ["aa", None][i % 2], ["s", None, "t"][i % 3], None) for i, text in enumerate(texts)]
    write_folder(spark, path, rows, [(1, item)])
    report = {(r["source"], r["lang"]): r for r in corpus_pipeline.source_report(spark, path).collect()}
    assert len(report) == 6 and sum(r["documents_in"] for r in report.values()) == len(texts)
    assert all(r["kept"] + sum(e["documents"] for e in r["rejected"]) == r["documents_in"] for r in report.values())
    rejected = {(key, e["stage"], e["reason"]) for key, r in report.items() for e in r["rejected"] if e["stage"] != "mixing sources"}
    assert rejected == {(("s", "aa"), "near duplicates", "near duplicate of a kept document"), ((None, None), "quality rules", "too_short"),
                        (("t", "aa"), "quality rules", "too_short"), (("s", None), "benchmark decontamination", "passage of a benchmark item")}


def test_run_writes_a_mix_with_masked_texts(spark, scratch_dir):
    path = f"{scratch_dir}/pipeline-run"
    # Made up: the passwords open nothing.
    write_folder(spark, path, [(i, prose(i, 200) + f" password=made-up-{i}", "aa", "s", 0) for i in range(20)], [(1, prose(99, 20))])
    mix = corpus_pipeline.run(spark, path).collect()
    assert 8 <= len(mix) <= 12
    assert all(r["text"].endswith(" <secret>") and r["n_chars"] == len(r["text"]) for r in mix)


def test_empty_folder(spark, scratch_dir):
    path = f"{scratch_dir}/pipeline-empty"
    write_folder(spark, path, [], [])
    assert corpus_pipeline.run(spark, path).count() == 0
