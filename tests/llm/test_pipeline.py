"""The corpus pipeline on the small table with nulls."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = corpus_pipeline.read(spark, odd_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd_dir)
        assert left.columns == docs.columns
        assert left.join(docs.select("doc_id"), "doc_id", "left_anti").isEmpty()
        docs = corpus_pipeline.cut_lineage(left, name)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert tokens.count() == docs.count() > 500
    assert tokens.where(~F.col("round_trip")).isEmpty()
