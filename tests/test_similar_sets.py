"""Near-duplicate sets when hundreds of games have the same one."""

from __future__ import annotations

import random

from meeplelens.operators.similarity import _meetings, near_duplicate_pairs


def test_games_with_equal_sets_are_all_paired(spark):
    base = [f"m{k}" for k in range(20)]
    rows = [(f"g{k:03}", base[::-1] if k % 2 else base) for k in range(150)] + [("h", base[:19]), ("i", base[:4]), ("j", ["x", "y", "z"])]
    found = near_duplicate_pairs(spark.createDataFrame(rows, "game_id string, items array<string>")).collect()
    pairs = {(r["game_a"], r["game_b"]): r["est_jaccard"] for r in found}
    assert len(found) == len(pairs) == 150 * 149 // 2 + 150
    assert pairs["g000", "g149"] == 1.0 and pairs["g007", "h"] == 0.95


def test_sets_that_share_only_common_items_are_not_compared(spark):
    rows = [(f"g{k:03}", ["a", "b", "c", "d", "e", f"x{k}", f"y{k}"]) for k in range(200)]
    met = _meetings(spark.createDataFrame(rows, "rep string, items array<string>"), 0.8, 8, 5)
    assert {r["rep"] for r in met.select("rep").distinct().collect()} == {g for g, _ in rows}
    assert met.groupBy("place").count().where("count > 1").count() == 0


def test_similar_sets_of_common_items_are_found(spark):
    draw = random.Random(3)
    items = [f"m{k}" for k in range(14)]
    sets = {f"g{k:03}": frozenset(draw.sample(items, draw.randint(3, 13))) for k in range(150)}
    found = near_duplicate_pairs(spark.createDataFrame([(g, list(s)) for g, s in sets.items()], "game_id string, items array<string>"))
    got = {(r["game_a"], r["game_b"]): r["est_jaccard"] for r in found.collect()}
    true = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
    assert all(j >= 0.8 and j == true[pair] for pair, j in got.items())
    near = [pair for pair, j in true.items() if j >= 0.9]
    assert len(near) > 20 and sum(pair in got for pair in near) >= 0.95 * len(near)
