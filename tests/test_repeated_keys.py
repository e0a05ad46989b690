"""Page bodies in which the service wrote a key twice; all bodies are made up for the test."""

from __future__ import annotations

import pytest

from meeplelens.plans import crawl, pages
from meeplelens.sources import tables

BODIES = {
    '{"count": 2, "count": 2, "games": [{"id": "a", "id": "b", "name": "One"}, {"id": "c", "price": 3.50}]}': None,
    '{"games": [{"id": "a"}], "games": [{"id": "d"}]}': None,
    '{"count": 1, "count": 1, "games": []}': None,
    '{"games": [{"id": "a", "id": "b"}]} more': "not_json",
    '{"games": [{"id": "a", "id": "b"}]} {}': "not_json",
    '{"games": [{"id": "a", "id": "b"}, {"id"': "not_json",
    "{'games': [], 'games': []}": "not_json",
    '{"count": 1, "count": 2}': "no_games",
    '{"games": null, "games": null}': "no_games",
    '[{"games": [], "games": []}]': "no_games",
    '{"games": {"id": 1, "id": 2}}': "games_not_array",
    '{"games": "[]", "games": "[1]"}': "games_not_array",
}


@pytest.fixture
def folder(spark, scratch_dir):
    rows = [(k, 1, 100 * k, 200, body) for k, body in enumerate(BODIES)]
    frame = spark.createDataFrame(rows, "page_id long, crawl_id long, skip long, http_status int, body string")
    frame.selectExpr("*", "timestamp'2020-01-06' AS fetched_at").write.parquet(
        tables.table_path(scratch_dir, tables.CATALOG_PAGES))
    return scratch_dir


def test_complete_pages_keep_their_games(spark, folder):
    reasons = {r["page_id"]: r["reason"] for r in pages.page_body_validation(spark, folder).collect()}
    assert reasons == {k: reason for k, reason in enumerate(BODIES.values()) if reason}
    games = [(r["skip"], r["name"], r["price"]) for r in pages.page_games_scan(spark, folder).collect()]
    assert sorted(games, key=str) == [(0, "One", None), (0, None, "3.50"), (100, None, None)]


def test_reports_on_pages_count_them(spark, folder):
    keys = {(r["key"], r["kind"]): r["n_pages"] for r in crawl.page_schema_drift(spark, folder).collect()}
    assert keys == {("id", "string"): 2, ("name", "string"): 1, ("price", "fraction"): 1}
