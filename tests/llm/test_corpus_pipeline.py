"""The corpus pipeline from end to end, on odd, unlabelled and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id string, text string"
# Made up for the test.
PASSAGE = "the quick brown fox jumps over the lazy dog near the old stone bridge at dawn"
CLEAN = "Harbour lights were slowly fading while fishermen carried baskets of silver herring towards the market square."


def _tables(spark, folder: str, documents: list, labels: list, benchmark: list) -> str:
    for name, rows, ddl in (("documents", documents, DOCUMENTS), ("labels", labels, LABELS), ("benchmark", benchmark, BENCHMARK)):
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_empty_tables_give_no_batches(spark, scratch):
    assert corpus_pipeline.run(spark, _tables(spark, scratch, [], [], [])).collect() == []


def test_unlabelled_documents_lose_only_copies_empty_texts_and_benchmark_passages(spark, scratch):
    texts = {1: CLEAN, 2: CLEAN, 3: "", 4: None, 5: f"Somebody wrote that {PASSAGE} and went home.",
             6: "An entirely different note about repairing bicycles in a cold garage during winter."}
    rows = [(i, t, None, None, None) for i, t in texts.items()]
    packed = corpus_pipeline.run(spark, _tables(spark, scratch, rows, [], [("b1", PASSAGE)]))
    assert sorted(r["doc_id"] for r in packed.collect()) == [1, 6]


def test_odd_documents_pass_every_stage_with_all_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, odd_dir).checkpoint()
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= before.count() and after.exceptAll(before).isEmpty(), name
        before = after
    assert before.groupBy("text").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("ids", [[None, None, 7], [7, 7, 7]])
def test_one_row_of_each_group_of_copies_stays(spark, scratch, ids):
    docs = spark.createDataFrame([(i, CLEAN, "en", None, None) for i in ids], DOCUMENTS)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch).collect()
    assert [r["doc_id"] for r in kept] == [7]
