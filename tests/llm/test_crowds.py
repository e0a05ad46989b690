"""Near-copies in large groups: few comparisons, and the same groups as brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa

from meeplelens.llm import shingle_join


def test_crowds_stay_rows_and_few_sets_become_pairs():
    rng = random.Random(1)
    groups = {k: sorted(rng.sample(range(10_000), size)) for k, size in enumerate([1, 2, 16, 17, 900, 3, 1, 40, 5])}
    rows = [(k, i, 100) for k, ids in groups.items() for i in ids for _ in range(rng.choice([1, 1, 2]))]
    for step in (1, 7, 5000):
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(rows[k:k + step]).T], ["shingle", "set_id", "n"])
                   for k in range(0, len(rows), step)]
        found = [r for b in shingle_join._meet(iter(batches)) for r in b.to_pylist()]
        pairs = sorted((r["a"], r["b"]) for r in found if r["shingle"] is None)
        crowds = [(r["shingle"], r["a"]) for r in found if r["shingle"] is not None]
        assert pairs == sorted(p for ids in groups.values() if len(ids) <= 16 for p in itertools.combinations(ids, 2))
        assert crowds == [(k, i) for k, ids in groups.items() if len(ids) > 16 for i in ids]


def test_large_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PAIRS_PER_ROW", 1)
    rng = random.Random(2)
    rows = []
    for group, changes in enumerate((1, 2, 3)):
        base = [f"w{group}x{k}" for k in range(200)]
        for _ in range(60):
            words = list(base)
            for k in rng.sample(range(200), changes):
                words[k] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(words)))
    sets = [set(zip(*(t.split()[k:] for k in range(4)), strict=False)) for _, t in rows]
    first = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and first[a] != first[b]:
            low, high = sorted((first[a], first[b]))
            first = [low if x == high else x for x in first]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.near_copies(docs).collect()}
    assert found == dict(enumerate(first))
    assert 3 < len(set(first)) < len(rows)


def test_estimated_sizes_stay_small_over_many_passes(spark, monkeypatch, capsys):
    monkeypatch.setattr(shingle_join, "PAIRS_PER_ROW", 0)
    rng = random.Random(2)
    rows = []
    for group in range(6):
        base = [f"w{group}x{k}" for k in range(200)]
        for _ in range(60):
            words = list(base)
            for k in rng.sample(range(200), 1 + group // 2):
                words[k] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(words)))
    shingle_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).explain("cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes" in plan
    assert max(map(int, re.findall(r"sizeInBytes=\S+E\+(\d+)", plan)), default=0) < 100
