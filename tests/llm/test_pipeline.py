"""The corpus pipeline from raw documents to shards."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_hand_documents_on(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(spark, docs, medium).checkpoint()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.7 * counts[0]
    assert counts[5] == counts[4]
    assert docs.groupBy("shard").count().count() == 24


def test_run_writes_every_stage(spark, small):
    assert corpus_pipeline.run(spark, small).where("slot is null").count() == 0
