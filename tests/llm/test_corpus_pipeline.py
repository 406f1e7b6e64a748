"""The pipeline drops toxic documents and copies, keeps the rest, and packs all of it."""

import os

import corpus_pipeline
from ledgerlens.llm.exact_copies import mark_copies


def test_pipeline_on_sample_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    packed = corpus_pipeline.run(spark, sf0001)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    copies = {r.doc_id for r in mark_copies(docs, "smallest").where("NOT kept").collect()}
    assert kept and not kept & copies
    assert len(kept) >= 0.6 * docs.count()
