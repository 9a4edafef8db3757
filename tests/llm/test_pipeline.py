"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from lakewright.llm import credentials


def test_stages_keep_the_columns_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).cache()
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert kept.select("doc_id").subtract(docs.select("doc_id")).isEmpty() and kept.count() > docs.count() / 2
        docs = kept
    assert not any(r["spans"] for r in credentials.find_secrets(docs).collect())
    assert set(corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).columns) == {*docs.columns, "copies"}
