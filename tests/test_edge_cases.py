"""Small hand-built inputs with odd rows: body checks, the edge catalog and writers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from meeplelens.functions.columns import clean_name, fold_name, parse_price
from meeplelens.operators import reports
from meeplelens.sources.dictionary import mechanics_dimension
from meeplelens.sources.pages import landed_snapshot, quarantined_pages, scan_games

T0 = dt.datetime(2021, 1, 1, 12, 0, 0)

# Page bodies made up for the test: well-formed, broken and odd.
BODIES = [
    (1, 0, '{"games": [{"id": "g1", "name": "Ash", "rank": 1, "price": 12.0, "mechanics": [{"id": "a"}, null, {"id": null}, {}]}], "count": 1}', None),
    (2, 100, '{"games": []}', None),
    (3, 200, None, "null_body"),
    (4, 300, '<html><body>503</body></html>', "not_json"),
    (5, 400, '{"games": [{"id": "g2"', "not_json"),
    (6, 500, '{"games": [{"id": "g3"}]} trailing', "not_json"),
    (7, 600, '{"games": []} {"games": []}', "not_json"),
    (8, 700, '{"error": "rate limited"}', "no_games"),
    (9, 800, '{"games": null}', "no_games"),
    (10, 900, '[{"games": []}]', "no_games"),
    (11, 1000, '{"games": "none"}', "games_not_array"),
    (12, 1100, '{"games": [null, {"name": "\\u00c9t\\u00e9", "price": "n/a"}]}', None),
]


@pytest.fixture()
def pages(spark):
    rows = [
        (pid, 1, skip, f"https://catalog.example/search?skip={skip}", 200, T0, T0, body)
        for pid, skip, body, _ in BODIES
    ]
    return spark.createDataFrame(
        rows,
        "page_id long, crawl_id long, skip long, url string, http_status int, fetched_at timestamp, "
        "landed_at timestamp, body string",
    )


def test_body_reasons(pages):
    got = {r.page_id: r.reason for r in quarantined_pages(pages).collect()}
    want = {pid: reason for pid, _, _, reason in BODIES if reason}
    assert got == want


def test_scan_of_odd_bodies(pages):
    games = scan_games(landed_snapshot(pages)).orderBy("skip", "position").collect()
    assert [(g.skip, g.position) for g in games] == [(0, 0), (1100, 0), (1100, 1)]
    ash, null_game, ete = games
    assert ash.price == "12.0" and ash.mechanic_ids == ["a", None, None, None]
    assert null_game.name is None and null_game.mechanic_ids is None
    assert ete.name == "Été" and ete.price == "n/a"


def test_snapshot_prefers_latest_good_fetch(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        (1, 1, 0, "u", 200, T0, T0, '{"games": [{"name": "old"}]}'),
        (2, 2, 0, "u", 200, later, later, '{"games": [{"name": "new"}]}'),
        (2, 2, 0, "u", 200, later, later, '{"games": [{"name": "new"}]}'),
        (3, 3, 0, "u", 503, later + dt.timedelta(hours=1), later, "<html/>"),
        (4, 1, 100, "u", 503, T0, T0, None),
    ]
    df = spark.createDataFrame(
        rows, "page_id long, crawl_id long, skip long, url string, http_status int, fetched_at timestamp, "
        "landed_at timestamp, body string")
    snap = landed_snapshot(df).collect()
    assert len(snap) == 1 and snap[0].page_id == 2 and snap[0].n_fetches == 3


def test_dimension_conflict_fails(spark):
    defs = spark.createDataFrame(
        [("a", "Alpha", None), ("a", "Alpha", "u"), ("b", "Beta", None), ("b", "beta", None)],
        "mechanic_id string, name string, url string",
    )
    with pytest.raises(Exception, match="mechanic id b has conflicting names"):
        mechanics_dimension(defs).collect()
    ok = mechanics_dimension(defs.where("mechanic_id = 'a'")).collect()
    assert [(r.mechanic_id, r.name) for r in ok] == [("a", "Alpha")]


EDGE_GAMES = [
    ("Ash", 1, 1, 4, 30, 45, "40.00", 2018, 4.5, ["a", "b", "c"]),
    ("Birch", 2, 2, 4, 60, 120, "55.50", 2018, 4.0, ["a"]),
    ("Cedar", 3, 2, 2, 20, 20, "15.00", 2018, 3.0, ["b", "zz"]),
    ("Dogwood", 4, 1, 1, 10, 10, "9.99", 2019, 5.0, []),
    ("Elm", 5, 3, 6, 60, 120, "55.50", 2019, 4.0, ["a", "a"]),
    ("Fir", 6, 0, 4, 15, 30, "0.00", 2019, 3.5, ["zz", "yy"]),
    ("Gum", None, None, 5, 45, 45, "25.00", None, 2.5, ["b", "d"]),
    ("Hazel", 8, 1, 2, 90, 90, "55.5", None, 4.0, ["c"]),
    ("Ivy", 9, 2, 5, 30, 60, "30.00", None, 3.25, ["d"]),
    ("Juniper", 10, 2, 4, 30, 30, "20.00", 2019, 4.75, None),
]


def test_constant_series_give_null_correlation(spark):
    gm = spark.createDataFrame(
        [(f"g{i}", 19.99, float(i), 30, 30) for i in range(50)],
        "name string, p double, average_user_rating double, min_playtime long, max_playtime long",
    ).withColumn("price", F.format_number("p", 2)).repartition(7)
    corr = reports.rating_correlations(gm).first()
    assert corr.price_corr is None and corr.playtime_corr is None
    norm = reports.minmax_normalized_series(gm).collect()
    assert all(r.price_norm is None and r.playtime_norm is None for r in norm)
    assert min(r.rating_norm for r in norm) == 0.0 and max(r.rating_norm for r in norm) == 1.0


def test_price_parsing_and_name_cleaning(spark):
    df = spark.createDataFrame(
        [(" 34.90 ", "  Straße   Forge "), ("n/a", "STRASSE FORGE"), ("NaN", "Café"), ("", None), (None, "Café"),
         ("1e3", "a\tb"), ("Infinity", "x")],
        "price string, name string",
    )
    got = df.select(parse_price("price").alias("p"), clean_name("name").alias("c"), fold_name("name").alias("f")).collect()
    assert [r.p for r in got] == [34.9, None, None, None, None, 1000.0, None]
    assert got[0].c == "Straße Forge" and got[0].f == got[1].f == "strasse forge"
    assert got[2].c == got[4].c == "Café"
    assert got[5].c == "a b" and got[3].c is None


def test_page_files_round_trip(spark, tiny_dir, scratch_dir):
    from meeplelens.sources import tables
    from meeplelens.sources.files import pages_from_files

    snapshot = landed_snapshot(tables.catalog_pages(spark, tiny_dir)).collect()
    folder = os.path.join(scratch_dir, "pages")
    os.makedirs(folder)
    import json

    for i, r in enumerate(snapshot):
        # Every other page is stored pretty-printed over many lines.
        body = json.dumps(json.loads(r.body), indent=1) if i % 2 else r.body
        with open(os.path.join(folder, f"{r.skip}_to_{r.skip + 100}"), "w", encoding="utf-8") as fh:
            fh.write(body)
    from_files = scan_games(landed_snapshot(pages_from_files(spark, folder)))
    from_table = scan_games(landed_snapshot(tables.catalog_pages(spark, tiny_dir)))
    assert sorted(from_files.collect()) == sorted(from_table.collect())


def test_mechanics_document(spark, scratch_dir):
    from meeplelens.sources.files import mechanics_from_document

    path = os.path.join(scratch_dir, "mechanics.json")
    # A made-up dictionary document spread over several lines, as such files usually are.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"mechanics": [\n {"id": "a1", "name": "Cut, Choose", "url": "u"},\n'
                 ' {"id": "b2", "name": "CLue"},\n {"id": "c3", "name": "Clue", "url": null}\n]}\n')
    dim = mechanics_dimension(mechanics_from_document(spark, path))
    assert sorted((r.mechanic_id, r.name) for r in dim.collect()) == [("a1", "Cut, Choose"), ("b2", "CLue"), ("c3", "Clue")]


def test_catalog_views_answer_sql(spark, tiny_dir):
    from meeplelens.plans.reports import mechanic_popularity
    from meeplelens.plans.views import register_catalog_views

    register_catalog_views(spark, tiny_dir)
    via_sql = spark.sql("SELECT mechanics, count(*) AS count FROM game_mechanic GROUP BY mechanics").collect()
    assert sorted(via_sql) == sorted(mechanic_popularity(spark, tiny_dir).collect())
    names = spark.sql("SELECT mechanic_name(mechanic_id) AS n, mechanics FROM record_game_mechanic").collect()
    assert all(r.n == r.mechanics for r in names)


def test_record_rules_on_odd_rows(spark):
    from meeplelens.sources.records import rule_violations

    t = T0
    later = T0 + dt.timedelta(minutes=5)
    # Made-up records: each row breaks the rules named in its game id, nulls break none.
    rows = [
        (1, "clean", t, later, "Ash", 3, 1, 4, 30, 45, "19.99", 4.0),
        (2, "players+playtime", t, later, "Elm", 2, 5, 2, 90, 30, "19.99", 4.0),
        (3, "rating_nan", t, later, "Fir", 2, 1, 2, 10, 20, "9", float("nan")),
        (4, "rating_high+price", t, later, "Gum", 2, 1, 2, 10, 20, "n/a", 5.5),
        (5, "rank+name", t, later, " \t ", 0, 1, 2, 10, 20, "", 1.0),
        (6, "received_early+noname", later, t, None, 4, 1, 2, 10, 20, "NaN", 0.0),
        (7, "all_null", t, later, "Ivy", None, None, None, None, None, None, None),
        (7, "all_null", t, later, "Ivy", None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "record_id long, game_id string, polled_at timestamp, received_at timestamp, name string, rank long, "
        "min_players long, max_players long, min_playtime long, max_playtime long, price string, "
        "average_user_rating double",
    )
    got = sorted((r.record_id, r.rule) for r in rule_violations(df).collect())
    assert got == [
        (2, "players_order"), (2, "playtime_order"),
        (3, "rating_range"),
        (4, "price_unparsable"), (4, "rating_range"),
        (5, "missing_name"), (5, "price_unparsable"), (5, "rank_range"),
        (6, "missing_name"), (6, "price_unparsable"), (6, "received_before_poll"),
    ]


def test_page_bodies_end_once_and_keep_price_text(spark):
    from meeplelens.functions.pages import body_reason, page_document

    bodies = ['{"games": []}', '{"games": []}] trailing', '{"games": []}, 1', "", '{"games": [{"price": 34.50}, {"price": 0.0005}]}',
              '{"games": [{"price": 12345678.9}, {"price": "34.99"}]}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, body string").select(
        "n", body_reason("body").alias("reason"), page_document("body")["games"]["price"].alias("prices")).orderBy("n").collect()
    assert [r["reason"] for r in rows] == [None, "not_json", "not_json", "not_json", None, None]
    assert rows[4]["prices"] == ["34.50", "0.0005"] and rows[5]["prices"] == ["12345678.9", "34.99"]
