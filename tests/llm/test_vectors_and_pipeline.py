"""Embedding groups against brute force, and the stages of the corpus pipeline."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from meeplelens.llm import vector_dedup


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    rows = [(k, (centres[k % 40] + 0.12 * rng.standard_normal(16)).tolist()) for k in range(400)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (402, None), (403, [0.0] * 16), (404, [None] * 16), (405, [float("nan")] * 16),
             (406, []), (407, [1.0, 2.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, links int")
    found = vector_dedup.near_vectors(vectors, block=64).toPandas().set_index("vec_id").sort_index()
    x = np.array([np.float32(v) for i, v in rows if i < 402], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    links = near.sum(1) - 1
    assert (found.n_links[:402] <= links).all() and found.n_links[:402].sum() >= 0.9 * links.sum()
    assert (found.n_links[402:] == 0).all() and found.kept[402:].all()
    assert (found.kept == (found.index == found.component_id)).all()


def test_all_links_of_large_tight_groups_are_counted(spark):
    rng = np.random.default_rng(4)
    rows = [(k, (1 + 0.001 * rng.standard_normal(16)).tolist()) for k in range(3000)]
    vectors = spark.createDataFrame([*rows, (3000, rows[0][1])], "vec_id long, embedding array<float>")
    found = vector_dedup.near_vectors(vectors, block=64, passes=8).toPandas()
    assert (found.n_links == 3000).all() and (found.component_id == 0).all()


def test_passes_follow_the_number_of_vectors():
    assert vector_dedup.passes_needed(1000) == 16 < vector_dedup.passes_needed(10**6) < vector_dedup.passes_needed(10**7)


def test_stages_keep_clean_documents_once(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "text", "en", None, 4), (10**9, None, None, None, None)],
                                docs.schema)
    rows = docs.unionByName(docs.limit(5)).unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, tiny_dir)
        assert kept.columns == docs.columns, name
        assert kept.where("doc_id IS NULL").count() == 2, name
        assert 0.7 * docs.count() <= kept.count() <= rows.count(), name
        if name == "near_copies":
            ids = [r["doc_id"] for r in kept.select("doc_id").where("doc_id IS NOT NULL").collect()]
            assert len(ids) == len(set(ids))
        assert stage(spark, rows.limit(0), tiny_dir).count() == 0, name
