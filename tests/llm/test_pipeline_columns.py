"""Pipeline stages on documents with extra columns named like those that joins make."""

from __future__ import annotations

import os

import corpus_pipeline

EXTRA = ("poor_id", "leak_id", "dropped_id", "first_id", "component_id", "copies")


def test_extra_columns_pass_through_the_filters(spark, tiny_dir):
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).selectExpr("*", *[f"doc_id AS {c}" for c in EXTRA])
    for _, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, tiny_dir)
        assert out.columns == docs.columns and 0 < out.where("poor_id = doc_id").count() <= docs.count()
