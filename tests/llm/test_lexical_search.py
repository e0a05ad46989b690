"""Ranked search against a plain computation over all documents."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from meeplelens.llm import lexical_search

DOCS = "doc_id long, text string, score string, item_id string, rank string"


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_ranking(docs, items, top):
    counted = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    df = collections.Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * sum(c.values()) * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, k, d, -s) for k, (s, _, d) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    words = [rng.choice("abcdefgé") * rng.randint(1, 3) + str(rng.randint(0, 9)) for _ in range(300)]
    weights = [1 / (k + 1) for k in range(300)]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(700)]
    docs += [(1000, None), (1001, ""), (1002, "?! --"), (1003, docs[5][1]), (5, docs[5][1]), (None, docs[6][1]), (1004, "a0 " * 50_000)]
    items = [(k, text(12).upper() + " only-here") for k in range(25)] + [(90, None), (91, ""), (92, "zzz"), (3, "a0 a0 b1"), (None, docs[6][1])]
    return docs, items


@pytest.mark.parametrize(("top", "shelf", "bundle"), [(50, 1 << 13, 1 << 22), (7, 60, 300)])
def test_ranking_matches_brute_force(spark, corpus, monkeypatch, top, shelf, bundle):
    monkeypatch.setattr(lexical_search, "SHELF_DOCS", shelf)
    monkeypatch.setattr(lexical_search, "BUNDLE_BYTES", bundle)
    docs, items = corpus
    table = spark.createDataFrame([(i, t, "", "", "") for i, t in docs], DOCS).repartition(9)
    found = lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"), top)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute_ranking(docs, items, top), key=key)


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a c")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert [r["doc_id"] for r in lexical_search.search(docs, items).collect()] == [1]
