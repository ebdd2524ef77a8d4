"""Stages of the way from raw documents to packed sequences. All texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import prose


def test_documents_without_an_id_pass_the_near_copies_stage(spark, scratch, odd_texts):
    copy = odd_texts[5]
    rows = [(None, copy), (None, copy), (None, None), (1, copy), (2, copy), (3, odd_texts[30])]
    path = f"{scratch}/without-ids"
    spark.createDataFrame(rows, "doc_id long, text string").write.mode("overwrite").parquet(path)
    found = corpus_pipeline.one_of_each_group(spark, spark.read.parquet(path), path).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [*rows[:4], rows[5]]))


def _shuffled_bytes(plan) -> int:
    """The size of all rows that the shuffles of a plan moved when it ran."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _shuffled_bytes(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _shuffled_bytes(plan.plan())
    own = plan.metrics().apply("dataSize").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


@pytest.mark.parametrize("stage", ["good_documents", "one_of_each_group"])
def test_stages_that_choose_documents_leave_their_texts_in_place(spark, scratch, stage):
    path = f"{scratch}/chosen-{stage}"
    copies = range(2, 200, 20)
    texts = {i: prose(i - (i in copies), 200 if i % 5 else 10) for i in range(200)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.mode("overwrite").parquet(f"{path}/documents")
    spark.createDataFrame([], "doc_id long, quality int").write.mode("overwrite").parquet(f"{path}/labels.parquet")
    chosen = getattr(corpus_pipeline, stage)(spark, spark.read.parquet(f"{path}/documents"), path)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {r["doc_id"]: r["text"] for r in chosen.collect()}
        moved = _shuffled_bytes(chosen._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    expected = {i for i in texts if (len(texts[i].split()) >= 20 if stage == "good_documents" else i not in copies)}
    assert found == {i: texts[i] for i in expected}
    assert 0 < moved < sum(map(len, texts.values())) / 4


@pytest.mark.parametrize("row_bits", [1, 19])
def test_documents_are_chosen_by_id_however_many_share_a_hash(spark, monkeypatch, row_bits):
    monkeypatch.setattr(corpus_pipeline, "ROW_BITS", row_bits)
    ids = [None, None, *range(1000), 7, 8]
    docs = spark.createDataFrame([(i, f"text {n}", n) for n, i in enumerate(ids)], "doc_id int, row string, kept long")
    judged = spark.createDataFrame([(i, n % 3 == 0 if n % 7 else None) for n, i in enumerate(ids)], "doc_id long, good boolean")
    good = {i for n, i in enumerate(ids) if n % 7 and n % 3 == 0}
    found = corpus_pipeline._only(docs, judged, "good").collect()
    assert sorted(r["kept"] for r in found) == [n for n, i in enumerate(ids) if i in good]
