"""Every stage keeps the table's columns and what it should, and stands odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved_table(stage(spark, docs, odd), "stage")
        assert docs.columns == columns
        assert 0.5 * kept < (kept := docs.count())
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert tokens.count() == kept


def test_stages_accept_an_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    assert [stage(spark, docs, odd).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
