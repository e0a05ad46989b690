"""Jobs without an exact SQL statement, checked against brute force, bounds or held-out accuracy."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from meeplelens.plans import approx, models
from meeplelens.plans.catalog_sql import CATALOG_CTE, RGM_CTE
from tests.compare import duck
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_approx_rating_quantiles_within_rank_error(spark, folder, con):
    got = approx.approx_rating_quantiles(spark, folder).orderBy("p").collect()
    ratings = np.sort(np.array([r[0] for r in con.execute(
        "SELECT average_user_rating FROM (SELECT DISTINCT ON (record_id) * FROM game_records ORDER BY record_id) "
        "WHERE average_user_rating IS NOT NULL AND NOT isnan(average_user_rating)").fetchall()]))
    n = len(ratings)
    assert [r.p for r in got] == approx.APPROX_PS
    values = [r.value for r in got]
    assert values == sorted(values)
    for r in got:
        assert r.n == n
        assert (ratings <= r.value).sum() >= (r.p - 0.01) * n
        assert (ratings >= r.value).sum() >= (1 - r.p - 0.01) * n


def test_approx_distinct_games_within_five_percent(spark, folder, con):
    got = {r.mechanic_id: r.est_games for r in approx.approx_distinct_games_per_mechanic(spark, folder).collect()}
    exact = dict(con.execute(
        "SELECT m.id, count(DISTINCT game_id) FROM (SELECT game_id, unnest(mechanics) AS m FROM game_records) "
        "WHERE m.id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_heavy_mechanics_bounds(spark, folder, con):
    got = {r.mechanic_id: r.est_count for r in approx.approx_heavy_mechanics(spark, folder).collect()}
    exact = dict(con.execute(
        "SELECT m.id, count(*) FROM (SELECT unnest(mechanics) AS m FROM "
        "(SELECT DISTINCT ON (record_id) * FROM game_records ORDER BY record_id)) WHERE m.id IS NOT NULL GROUP BY 1"
    ).fetchall())
    total = sum(exact.values())
    for k, v in exact.items():
        if v >= 0.01 * total:
            assert k in got
        if v < 0.009 * total:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * total


def _cooccurrence(con):
    return con.execute("WITH " + RGM_CTE + """
        SELECT a.mechanics, b.mechanics, count(*) FROM members a JOIN members b
        ON a.game_id = b.game_id AND a.mechanics < b.mechanics GROUP BY 1, 2""").fetchall()


def _nodes(con):
    return [r[0] for r in con.execute("WITH " + RGM_CTE + " SELECT DISTINCT mechanics FROM members").fetchall()]


def test_pagerank_matches_power_iteration(spark, folder, con):
    nodes = sorted(_nodes(con))
    idx = {n: i for i, n in enumerate(nodes)}
    m = len(nodes)
    w = np.zeros((m, m))
    for a, b, c in _cooccurrence(con):
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    out_w = w.sum(axis=1)
    score = np.full(m, 1.0 / m)
    for _ in range(1000):
        dangling = score[out_w == 0].sum()
        flow = (score[out_w > 0, None] * w[out_w > 0] / out_w[out_w > 0, None]).sum(axis=0)
        score = 0.15 / m + 0.85 * (flow + dangling / m)
    got = {r.mechanics: r for r in models.mechanic_graph_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(r.score for r in got.values()), 1.0, rel_tol=1e-6)
    for n, i in idx.items():
        assert abs(got[n].score - score[i]) <= 1e-4 * score[i]
        assert got[n].degree == int((w[i] > 0).sum())


def test_components_match_union_find(spark, folder, con):
    nodes = _nodes(con)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, c in _cooccurrence(con):
        if c >= 20:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    got = {r.mechanics: r for r in models.mechanic_graph_components(spark, folder).collect()}
    assert set(got) == set(nodes)
    for members in groups.values():
        smallest = min(members)
        for n in members:
            assert got[n].component == smallest
            assert got[n].size == len(members)


def test_game_clusters_is_a_kmeans_fixed_point(spark, folder, con):
    rows = con.execute("WITH " + CATALOG_CTE + """
        SELECT game_id, average_user_rating, price_value, (min_playtime + max_playtime) / 2.0,
               CAST(min_players AS DOUBLE)
        FROM catalog WHERE isfinite(average_user_rating) AND isfinite(price_value)
          AND min_playtime IS NOT NULL AND max_playtime IS NOT NULL AND min_players IS NOT NULL""").fetchall()
    ids = [r[0] for r in rows]
    x = np.array([r[1:] for r in rows], dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    got = {r.game_id: r.cluster for r in models.game_clusters(spark, folder).collect()}
    assert set(got) == set(ids)
    labels = np.array([got[i] for i in ids])
    assert sorted(set(labels)) == list(range(8))
    centers = np.array([z[labels == k].mean(axis=0) for k in range(8)])
    d = ((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(ids)), labels]
    assert np.all(d.min(axis=1) >= own - 1e-9 * np.maximum(1.0, own))


def test_linear_model_matches_lstsq(spark, folder, con):
    rows = con.execute("WITH " + CATALOG_CTE + """
        SELECT average_user_rating, price_value, (min_playtime + max_playtime) / 2.0, min_players, max_players
        FROM catalog WHERE isfinite(average_user_rating) AND isfinite(price_value)
          AND min_playtime IS NOT NULL AND max_playtime IS NOT NULL
          AND min_players IS NOT NULL AND max_players IS NOT NULL""").fetchall()
    a = np.array(rows, dtype=float)
    design = np.column_stack([np.ones(len(a)), a[:, 1:]])
    coef, *_ = np.linalg.lstsq(design, a[:, 0], rcond=None)
    fitted = design @ coef
    r2 = 1 - ((a[:, 0] - fitted) ** 2).sum() / ((a[:, 0] - a[:, 0].mean()) ** 2).sum()
    got = {r.term: r for r in models.rating_linear_model(spark, folder).collect()}
    for term, c in zip(["intercept", *models.LINEAR_TERMS], coef):
        assert math.isclose(got[term].coefficient, c, rel_tol=1e-6, abs_tol=1e-9)
        assert got[term].n == len(a)
        assert math.isclose(got[term].r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_rating_prediction_beats_the_mean(spark, folder, scratch_dir):
    out = models.rating_prediction_model(spark, folder, model_dir=os.path.join(scratch_dir, "model")).collect()
    assert out and all(r.game_id[0] in "0123456789AB" for r in out)
    assert all(math.isfinite(r.predicted) for r in out)
    from meeplelens.plans.records import current_game_catalog
    from pyspark.sql import functions as F

    train = current_game_catalog(spark, folder).where(
        F.col("average_user_rating").isNotNull() & ~F.isnan("average_user_rating")
        & ~F.substring("game_id", 1, 1).rlike("^[0-9AB]$")
    )
    mean = train.agg(F.avg("average_user_rating")).first()[0]
    rmse = math.sqrt(sum((r.predicted - r.actual) ** 2 for r in out) / len(out))
    base = math.sqrt(sum((mean - r.actual) ** 2 for r in out) / len(out))
    assert rmse <= 0.98 * base
    assert os.path.isdir(os.path.join(scratch_dir, "model"))


def test_stratified_sample_takes_a_tenth_of_each_year(spark, folder, con):
    sizes = dict(con.execute("WITH " + CATALOG_CTE + " SELECT year_published, count(*) FROM catalog GROUP BY 1").fetchall())
    first = models.stratified_game_sample(spark, folder, seed=1).collect()
    again = models.stratified_game_sample(spark, folder, seed=1).collect()
    other = models.stratified_game_sample(spark, folder, seed=2).collect()
    assert sorted(first) == sorted(again)
    assert sorted(first) != sorted(other)
    got = {}
    for r in first:
        got[r.year_published] = got.get(r.year_published, 0) + 1
    assert len({r.game_id for r in first}) == len(first)
    assert got == {y: math.ceil(n / 10) for y, n in sizes.items()}


def test_similar_games_approx_recall_and_precision(spark):
    folder = os.path.join(data_root(), "sf0.1")
    con = duck(folder)
    exact = con.execute("WITH " + RGM_CTE + """,
        sets AS (SELECT game_id, list(mechanics) AS items FROM members GROUP BY game_id HAVING count(*) >= 3)
        SELECT a.game_id, b.game_id,
               len(list_intersect(a.items, b.items)) / len(list_distinct(list_concat(a.items, b.items)))
        FROM sets a JOIN sets b ON a.game_id < b.game_id""").fetchall()
    truth = {(a, b): j for a, b, j in exact}
    got = models.similar_games_approx(spark, folder).collect()
    pairs = [(r.game_a, r.game_b) for r in got]
    assert len(pairs) == len(set(pairs))
    for r in got:
        assert r.game_a < r.game_b
        assert truth[(r.game_a, r.game_b)] >= 0.6
        assert abs(r.est_jaccard - truth[(r.game_a, r.game_b)]) <= 0.1
    high = [p for p, j in truth.items() if j >= 0.9]
    found = set(pairs)
    assert high and sum(p in found for p in high) >= 0.95 * len(high)
