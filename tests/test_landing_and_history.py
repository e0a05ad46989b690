"""Written tables read back, and price order among records of the same time."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from meeplelens.plans import crawl, history, makers, records
from meeplelens.sources import fetch, tables
from meeplelens.sources.pages import landed_snapshot, scan_games


def test_fetched_pages_land_where_the_page_jobs_read_them(spark, scratch_dir):
    served = os.path.join(scratch_dir, "served")
    os.makedirs(served)
    for skip, price in ((0, "34.50"), (100, '"n/a"')):
        with open(os.path.join(served, f"{skip}.json"), "w", encoding="utf-8") as page:
            page.write('{"games": [{"id": "g%d", "price": %s}]}' % (skip, price))
    manifest = fetch.page_manifest(spark, f"file://{served}/%d.json", 2)
    landed = tables.table_path(scratch_dir, tables.CATALOG_PAGES)
    fetch.land_fetched(fetch.fetch_pages(manifest, parallelism=2, retries=0), landed, crawl_id=7)
    pages = tables.catalog_pages(spark, scratch_dir)
    assert pages.select("page_id").distinct().count() == 2
    games = scan_games(landed_snapshot(pages), extra=("game_id",))
    assert sorted((r.skip, r.game_id, r.price) for r in games.collect()) == [(0, "g0", "34.50"), (100, "g100", "n/a")]


def test_price_drops_follow_record_order_within_one_time(spark, scratch_dir):
    rows = [(1, "a", 1, "10"), (2, "a", 2, "20"), (3, "a", 2, "5"), (4, "a", 3, "7"), (4, "a", 3, "7")]
    feed = spark.createDataFrame(rows, "record_id long, game_id string, t long, price string")
    feed.withColumn("polled_at", F.timestamp_seconds("t")).write.parquet(tables.table_path(scratch_dir, tables.GAME_RECORDS))
    drops = history.price_drop_alerts(spark, scratch_dir).collect()
    assert [(r.old_price, r.new_price, r.drop_pct) for r in drops] == [(20.0, 5.0, 75.0)]


def test_whole_numbers_beyond_a_bigint_are_integers(spark, scratch_dir):
    body = '{"games": [{"big": 12345678901234567890, "part": 40.0, "small": 4}]}'
    spark.createDataFrame([(1, body)], "page_id long, body string").write.parquet(
        tables.table_path(scratch_dir, tables.CATALOG_PAGES))
    kinds = {r.key: r.kind for r in crawl.page_schema_drift(spark, scratch_dir).collect()}
    assert kinds == {"big": "integer", "part": "fraction", "small": "integer"}


def test_quarantine_holds_whole_records(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "quarantine")
    broken = records.record_validation(spark, tiny_dir, quarantine=out)
    stored = spark.read.parquet(out)
    assert set(tables.game_records(spark, tiny_dir).columns) < set(stored.columns)
    assert stored.select(F.sum(F.size("rules"))).first()[0] == broken.count() > 0


def test_publisher_report_is_written_in_order(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "publishers")
    report = makers.publisher_rating_report(spark, tiny_dir, output=out).collect()
    assert report and len(report) == spark.read.csv(out).count()
    assert [r.average_rating for r in report] == sorted((r.average_rating for r in report), reverse=True)
