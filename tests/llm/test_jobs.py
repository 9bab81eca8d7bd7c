import os

import pytest

import corpus_pipeline
from starloom.llm import jobs


def accuracy(spark, folder, scores, label, value):
    labels = jobs.table(spark, folder, "labels").select("doc_id", label)
    rows = scores.where("held_out").join(labels, "doc_id").where(f"{label} = {value}").collect()
    return sum(r["predicted"] == value for r in rows) / len(rows)


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_toxicity(spark, corpus):
    scores = jobs.toxicity_scores(spark, corpus).cache()
    assert accuracy(spark, corpus, scores, "toxic", 0) > 0.97 and accuracy(spark, corpus, scores, "toxic", 1) > 0.4


def test_held_out_quality(spark, corpus):
    scores = jobs.quality_scores(spark, corpus).cache()
    assert accuracy(spark, corpus, scores, "quality", 1) > 0.95 and accuracy(spark, corpus, scores, "quality", 0) > 0.9


def test_pipeline_keeps_its_promises(spark, corpus):
    docs = jobs.table(spark, corpus, "documents")
    out = corpus_pipeline.run(spark, corpus)
    assert out.columns == [*docs.columns, "shard", "slot"]
    counts = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 1
    assert out.join(docs, docs.columns, "left_anti").isEmpty()
