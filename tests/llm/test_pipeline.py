"""The corpus pipeline on odd rows and on an empty table."""

from __future__ import annotations

import tempfile

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_take_odd_and_empty_tables(spark, odd_documents, no_documents):
    made = spark.createDataFrame([(20, "Call +1 (555) 123-4567 about the garden gate, please.", "en", "s", 50)], odd_documents.select(COLUMNS).schema)
    for docs in (odd_documents.select(COLUMNS).union(made), no_documents.select(COLUMNS)):
        folder = tempfile.mkdtemp(prefix="tidemark-corpus-")
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        kept = docs
        for name, function in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.stage(spark, function(spark, kept, folder), name.replace(" ", "-"))
            assert kept.columns == COLUMNS
        assert not kept.filter("text like '%123-4567%'").count()
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
        assert packed.filter("start = 0").count() == kept.count() and (kept.count() > 5) == (docs.count() > 0)
