"""The record feed as a run: landed, checked, merged into stored tables and summed up; and what changed each day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meeplelens import sinks
from meeplelens.batches import BatchTable
from meeplelens.functions.columns import utc_day
from meeplelens.functions.pages import mechanic_ids
from meeplelens.plans import history
from meeplelens.session import fresh_dir, list_subdirs, step_done
from meeplelens.sources import records as rec
from meeplelens.sources import tables

COMPARED = tuple(sorted(c for c in rec.CATALOG_COLUMNS if c not in ("game_id", "record_id", "polled_at", "n_records")))


class FeedTables:
    """The stored tables of a feed below ``root``: landed records, quarantine, catalog and price history.

    Each batch of records writes to every table and is then noted as
    committed; readers see the tables as of the last committed batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.failing = BatchTable(spark, os.path.join(root, "quarantine"), merge=None)
        self.catalogs = BatchTable(spark, os.path.join(root, "catalog"), merge=rec.combined_catalog)
        self.commits = BatchTable(spark, os.path.join(root, "commits"))

    def next_batch(self) -> int:
        """The number of the first batch that is not committed."""
        return max((last for _, last in self.commits.parts()), default=-1) + 1

    def records(self, schema, before: int | None = None) -> DataFrame:
        """Landed records, each once, with ``day``; stored by batch and polling day."""
        before = self.next_batch() if before is None else before
        landed = os.path.join(self.root, "landed")
        folders = [os.path.join(landed, name) for name in list_subdirs(self.spark, landed, "batch=")
                   if int(name.removeprefix("batch=")) < before]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", landed).parquet(*folders).select(*schema.fieldNames())

    def quarantine(self, schema=None) -> DataFrame:
        """Records that break a rule, whole, with the ``rules``."""
        return self.failing.read(self.next_batch(), schema)

    def catalog(self, schema=None) -> DataFrame:
        """The current row of every game."""
        return rec.combined_catalog(self.catalogs.read(self.next_batch(), schema))

    def prices(self, before: int | None = None) -> DataFrame:
        """Price intervals of every game, with the bookkeeping for later merges."""
        before = self.next_batch() if before is None else before
        return sinks.read_latest_version(self.spark, os.path.join(self.root, "prices"), before=before).where(~F.col("removed"))

    def add(self, batch: DataFrame, number: int) -> None:
        """Bring a batch of the feed into all tables.

        Numbers rise from batch to batch; a batch that was stopped is run
        again under its number with the same rows, and goes on after the last
        table that it finished.  Records that came before change nothing.
        """
        if number < self.next_batch():
            return
        landing = os.path.join(self.root, "landed", f"batch={number}")
        landed_schema = rec.landed_records(batch.limit(0)).schema
        if not step_done(self.spark, landing):
            new = sinks.unseen_rows(batch, number, os.path.join(self.root, "seen"), "record_id", "polled_at")
            sinks.write_by_day(rec.landed_records(new), landing, "record_id")
        new = self.spark.read.schema(landed_schema).parquet(landing)
        if not self.failing.has(number):
            self.failing.write(rec.failing_records(new), number)
        if not self.catalogs.has(number):
            self.catalogs.write(rec.current_catalog(new, once=True), number)
        prices = os.path.join(self.root, "prices")
        intervals = BatchTable(self.spark, prices, None)
        if not intervals.has(number):
            if intervals.parts(number):
                changes = history.price_history_changes(self.prices(number), new, self.records(landed_schema, number + 1))
            else:
                changes = history.price_runs(new, keep_last=True).select(*history.HISTORY_COLUMNS, F.lit(False).alias("removed"))
            sinks.upsert_version(changes, number, prices, history.HISTORY_KEY, merge=False)
        self.commits.write(self.spark.range(1).select(F.lit(number).alias("batch"), F.current_timestamp().alias("at")), number)


def feed_summary(stored: FeedTables) -> DataFrame:
    """Per game: records, failing records, price intervals, the last price and since when, and the lowest price."""
    failed = stored.quarantine().groupBy("game_id").agg(F.count(F.lit(1)).alias("n_failed"))
    prices = stored.prices().groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.max(F.when(F.col("valid_to").isNull(), F.struct("valid_from", "first_record_id", "price_value"))).alias("last"),
        F.min("price_value").alias("lowest_price"))
    none = F.lit(0).cast("long")
    return stored.catalog().select("game_id", "n_records").join(failed, "game_id", "left").join(prices, "game_id", "left").select(
        "game_id", "n_records", F.coalesce("n_failed", none).alias("n_failed"), F.coalesce("n_prices", none).alias("n_prices"),
        F.col("last.price_value").alias("last_price"), F.col("last.valid_from").alias("last_price_since"), "lowest_price")


def feed_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the whole record feed into stored tables and sum up each game from them."""
    stored = FeedTables(spark, fresh_dir(spark, "feed_refresh_run"))
    stored.add(tables.game_records(spark, tables_dir), 0)
    return feed_summary(stored)


def catalog_changes(records: DataFrame) -> DataFrame:
    """Which games of the current catalog each arrival day added or updated, and in which columns.

    Each day's newest record of a game is compared with the newest of all days
    before.  Days are summed up first, so a game has at most one row a day,
    however often it was observed.
    """
    order = F.struct("best.polled_at", "best.record_id")
    held = F.struct("held.polled_at", "held.record_id")
    days = records.groupBy("game_id", utc_day("received_at").alias("day")).agg(
        F.max(rec.winner_struct(mechanic_ids("mechanics"))).alias("best"))
    so_far = Window.partitionBy("game_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    changed = days.withColumn("held", F.max("best").over(so_far)).where(F.col("held").isNull() | (order > held))
    values = changed.select("day", "game_id", "best", "held", *[
        rec.catalog_value(c, side).alias(f"{side}_{c}") for side in ("best", "held") for c in COMPARED])
    differing = F.filter(F.array(*[F.when(~F.col(f"best_{c}").eqNullSafe(F.col(f"held_{c}")), F.lit(c)) for c in COMPARED]),
                         lambda c: c.isNotNull())
    is_new = F.col("held").isNull()
    return values.select(
        "day", "game_id", F.when(is_new, "insert").otherwise("update").alias("change"),
        F.col("best.record_id").alias("record_id"), F.col("held.record_id").alias("prev_record_id"),
        F.when(~is_new, differing).alias("changed_columns"))


def catalog_change_feed(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store the catalog's changes by arrival day at ``output``, so that each day can be read alone, and return them."""
    output = output or fresh_dir(spark, "catalog_change_feed")
    changes = catalog_changes(tables.game_records(spark, tables_dir))
    sinks.write_by_day(changes, output, "game_id")
    return spark.read.schema(changes.schema).parquet(output).select(*changes.columns)
