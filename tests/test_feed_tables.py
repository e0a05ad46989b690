"""The stored feed tables after batches in any order, with repeats, stops and restarts."""

from __future__ import annotations

import os

import pytest
from meeplelens.plans import feed
from meeplelens.sources import records as rec
from meeplelens.sources import tables

INTERVAL = ("game_id", "price_value", "valid_from", "valid_to", "n_records")


def files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def rows(df, *columns):
    return sorted(df.select(*columns).collect(), key=str)


def test_unchanged_intervals_are_not_written_again(spark, scratch_dir):
    def batch(*polls):
        return spark.createDataFrame(
            [(i, g, t, p) for i, g, t, p in polls], "record_id long, game_id string, t long, price string"
        ).selectExpr("record_id", "game_id", "timestamp_seconds(t) AS polled_at", "timestamp_seconds(t) AS received_at",
                     *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
                       if f.name not in ("record_id", "game_id", "polled_at", "received_at", "price")], "price")

    fields = tables.game_records(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).schema.fields
    stored = feed.FeedTables(spark, scratch_dir)
    stored.add(batch((1, "a", 1, "5"), (2, "a", 2, "6"), (3, "a", 9, "7"), (4, "b", 1, "1")), 0)
    stored.add(batch((5, "a", 10, "8"), (6, "b", 5, "1.0")), 1)
    stored.add(batch((7, "a", 3, "5")), 2)
    written = [{(r["game_id"], r["price_value"], r["removed"]) for r in spark.read.parquet(
        os.path.join(scratch_dir, "prices", f"batches={n}-{n}")).collect()} for n in (1, 2)]
    assert written == [{("a", 7.0, False), ("a", 8.0, False), ("b", 1.0, False)}, {("a", 6.0, False), ("a", 5.0, False)}]
    assert [r["price_value"] for r in stored.prices().where("game_id = 'a'").orderBy("valid_from").collect()] == [5, 6, 5, 7, 8]


def test_each_day_of_changes_can_be_read_alone(spark, tiny_dir, scratch_dir):
    changes = feed.catalog_change_feed(spark, tiny_dir, scratch_dir)
    day = changes.groupBy("day").count().orderBy("day").first()
    assert spark.read.parquet(os.path.join(scratch_dir, f"day={day['day']}")).count() == day["count"]
    last = changes.groupBy("game_id").agg({"record_id": "count"}).count()
    newest = {r["game_id"]: r["record_id"] for r in changes.orderBy("day").collect()}
    current = rec.current_catalog(tables.game_records(spark, tiny_dir), ["record_id"])
    assert last == len(newest) and newest == dict(map(tuple, current.collect()))
