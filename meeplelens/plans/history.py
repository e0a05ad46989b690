"""Jobs over the time order of the record feed: price history, rating jumps and trends.

Per-game order is handled by the range-partitioned operators of
``meeplelens.operators.ordered``; the closely watched game, with a large share
of all observations, is spread over many tasks instead of one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.functions.columns import clean_name, fold_name, parse_price, utc_day
from meeplelens.operators.ordered import (
    last_seen_on_layout,
    layout,
    next_on_layout,
    previous_on_layout,
    with_previous,
)
from meeplelens.sources import tables

HOUR_MICROS = 3_600_000_000
DAY_SECONDS = 86_400.0


def _distinct(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Distinct records (by record_id) restricted to the columns a job needs."""
    return tables.game_records(spark, tables_dir).select("record_id", *cols).dropDuplicates(["record_id"])


def _priced(records: DataFrame) -> DataFrame:
    return records.select(
        "game_id", "polled_at", "record_id", parse_price("price").alias("price_value")
    ).where(F.col("price_value").isNotNull())


def price_runs(records: DataFrame, keep_last: bool = False) -> DataFrame:
    """Maximal runs of unchanged parsed price per game, in (polled_at, record_id) order.

    Columns: game_id, price_value, valid_from, valid_to (start of the next
    run, null for the last), n_records; with ``keep_last`` also the run's
    last record (``last_polled_at``, ``last_record_id``) for later merges.
    """
    return _runs_of(_priced(records), keep_last)


def _runs_of(priced: DataFrame, keep_last: bool) -> DataFrame:
    order = ["polled_at", "record_id"]
    laid = layout(priced, ["game_id"], order)
    prev = previous_on_layout(laid, ["game_id"], order, ["price_value"])
    both = next_on_layout(prev, ["game_id"], order, ["polled_at"])
    starts = both.withColumn(
        "_start",
        F.when(
            F.col("prev_price_value").isNull() | (F.col("prev_price_value") != F.col("price_value")),
            F.struct("polled_at", "record_id"),
        ),
    )
    filled = last_seen_on_layout(starts, ["game_id"], order, "_start", "_run")
    # A run ends where the next record starts the next run: valid_to is the
    # polled_at of the record after the run's last record.
    runs = filled.groupBy("game_id", "_run").agg(
        F.first("price_value").alias("price_value"),
        F.count(F.lit(1)).alias("n_records"),
        F.max(F.struct("polled_at", "record_id", "next_polled_at")).alias("_last"),
    )
    cols = [
        "game_id", "price_value", F.col("_run.polled_at").alias("valid_from"),
        F.col("_last.next_polled_at").alias("valid_to"), "n_records",
    ]
    if keep_last:
        cols += [
            F.col("_last.polled_at").alias("last_polled_at"), F.col("_last.record_id").alias("last_record_id"),
            F.col("_run.record_id").alias("first_record_id"),
        ]
    return runs.select(*cols)


HISTORY_KEY = ["game_id", "valid_from", "first_record_id"]
HISTORY_COLUMNS = [*HISTORY_KEY, "price_value", "valid_to", "n_records", "last_polled_at", "last_record_id"]


def price_history_changes(stored: DataFrame, new_records: DataFrame, landed: DataFrame) -> DataFrame:
    """What records not merged before change in a stored price history: new and changed intervals, and ``removed`` ones.

    ``stored`` is a history with run bookkeeping (``price_runs(...,
    keep_last=True)``), ``landed`` the landed feed including the new records.
    A game whose new records all follow its open run has that run extended or
    closed, and new runs appended.  Only a game that received a record older
    than the end of its open run - which can split a closed interval - is
    recomputed from the landed feed, and of it only the differences are
    returned.
    """
    new = _priced(new_records)
    first_new = new.groupBy("game_id").agg(F.min(F.struct("polled_at", "record_id")).alias("_first"))
    open_runs = stored.where(F.col("valid_to").isNull()).select(
        "game_id", F.struct(F.col("last_polled_at").alias("polled_at"), F.col("last_record_id").alias("record_id")).alias("_end"),
        F.col("price_value").alias("_open_price"), F.col("valid_from").alias("_open_from"),
        F.col("n_records").alias("_open_n"), F.col("first_record_id").alias("_open_first"),
    )
    touched = first_new.join(open_runs, "game_id", "left")
    late = touched.where(F.col("_end").isNotNull() & (F.col("_first") <= F.col("_end"))).select("game_id")
    in_order = touched.join(late, "game_id", "left_anti")

    # In-order games: runs over (the open run's last record, then the new records).
    seeds = in_order.where(F.col("_end").isNotNull()).select(
        "game_id", F.col("_end.polled_at").alias("polled_at"), F.col("_end.record_id").alias("record_id"),
        F.col("_open_price").alias("price_value"),
    )
    fresh = _runs_of(new.join(in_order.select("game_id"), "game_id", "left_semi").unionByName(seeds), True)
    info = in_order.select("game_id", "_end", "_open_from", "_open_n", "_open_first")
    marked = fresh.join(info, "game_id", "left").withColumn(
        "_continues",
        F.coalesce(F.struct("valid_from", "first_record_id") == F.col("_end"), F.lit(False)),
    )
    # The run starting at the seed continues the open run: same start, counts added.
    continued = marked.where(F.col("_continues")).select(
        "game_id", F.col("_open_from").alias("valid_from"), F.col("_open_first").alias("first_record_id"), "price_value",
        "valid_to", (F.col("_open_n") + F.col("n_records") - 1).alias("n_records"), "last_polled_at", "last_record_id",
    )
    appended = marked.where(~F.col("_continues")).select(*HISTORY_COLUMNS)

    before = stored.join(late, "game_id", "left_semi").select(*HISTORY_COLUMNS)
    after = _runs_of(_priced(landed.join(late, "game_id", "left_semi")), True).select(*HISTORY_COLUMNS)
    removed = before.join(after.select(*HISTORY_KEY), HISTORY_KEY, "left_anti")
    return (
        continued.unionByName(appended).unionByName(after.subtract(before)).withColumn("removed", F.lit(False))
        .unionByName(removed.withColumn("removed", F.lit(True)))
    )


def merge_price_history(stored: DataFrame, new_records: DataFrame, landed: DataFrame) -> DataFrame:
    """The complete price history after ``price_history_changes``."""
    changes = price_history_changes(stored, new_records, landed)
    return stored.select(*HISTORY_COLUMNS).join(changes.select(*HISTORY_KEY), HISTORY_KEY, "left_anti").unionByName(
        changes.where(~F.col("removed")).drop("removed"))


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each game's price, one per run of unchanged price."""
    return price_runs(_distinct(spark, tables_dir, "game_id", "polled_at", "price"))


def price_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation where a game's price fell below its previous price, with the drop in percent.

    Each priced record is compared with the one before it in (polled_at,
    record_id) order, which also settles records of the same time.
    """
    priced = _priced(_distinct(spark, tables_dir, "game_id", "polled_at", "price"))
    prev = with_previous(priced, ["game_id"], ["polled_at", "record_id"], ["price_value"])
    old, new = F.col("prev_price_value"), F.col("price_value")
    return prev.where(new < old).select(
        "game_id", F.col("polled_at").alias("alert_at"), old.alias("old_price"), new.alias("new_price"),
        F.when(old != 0, 100.0 * (old - new) / old).alias("drop_pct"),
    )


def rating_jump_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Consecutive observations of a game whose rating moves by more than ``threshold``."""
    rated = _distinct(spark, tables_dir, "game_id", "polled_at", "average_user_rating").where(
        F.col("average_user_rating").isNotNull()
    )
    prev = with_previous(rated, ["game_id"], ["polled_at", "record_id"], ["average_user_rating"])
    delta = F.col("average_user_rating") - F.col("prev_average_user_rating")
    return prev.where(F.abs(delta) > threshold).select(
        "game_id", "record_id", "polled_at", F.col("prev_average_user_rating").alias("prev_rating"),
        F.col("average_user_rating").alias("rating"), delta.alias("delta"),
    )


def rating_trend_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each game's rating over time, in points per 30 days.

    A plain aggregation (``regr_slope``) with partial combination; no ordering
    is needed.
    """
    r = F.col("average_user_rating")
    rated = _distinct(spark, tables_dir, "game_id", "polled_at", "average_user_rating").where(
        r.isNotNull() & ~F.isnan(r)
    )
    days = (F.unix_micros("polled_at") / 1e6 / DAY_SECONDS).alias("t")
    per = rated.select("game_id", "polled_at", r.alias("r"), days).groupBy("game_id").agg(
        (F.regr_slope("r", "t") * 30).alias("slope_per_30d"),
        F.count(F.lit(1)).alias("n_points"),
        F.min("polled_at").alias("first_at"),
        F.max("polled_at").alias("last_at"),
        F.avg("r").alias("mean_rating"),
    )
    return per.where(F.col("first_at") < F.col("last_at"))


def daily_catalog_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations, distinct games, mean rating and late arrivals per UTC day and source."""
    recs = _distinct(spark, tables_dir, "game_id", "polled_at", "received_at", "source", "average_user_rating")
    late = (F.unix_micros("received_at") - F.unix_micros("polled_at")) > HOUR_MICROS
    return recs.groupBy(utc_day("polled_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("game_id").alias("n_games"),
        F.avg("average_user_rating").alias("mean_rating"),
        F.count_if(late).cast("long").alias("n_late"),
    )


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game, distinct raw, cleaned and case-folded spellings of its title.

    Names are first counted per (game, raw name), so the cleaning UDFs run on
    distinct spellings only, however many observations a game has.
    """
    recs = _distinct(spark, tables_dir, "game_id", "name").where(F.col("name").isNotNull())
    spellings = recs.groupBy("game_id", "name").agg(F.count(F.lit(1)).alias("n"))
    cleaned = spellings.select(
        "game_id", "name", "n", clean_name("name").alias("clean"), fold_name("name").alias("folded")
    )
    per_clean = cleaned.groupBy("game_id", "clean").agg(F.sum("n").alias("n"))
    # Most records first, then the smallest cleaned name: maximise (n, -name)
    # by taking the minimum of (-n, name).
    best = per_clean.groupBy("game_id").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "clean")).alias("b"))
    counts = cleaned.groupBy("game_id").agg(
        F.count_distinct("name").alias("n_raw"),
        F.count_distinct("clean").alias("n_clean"),
        F.count_distinct("folded").alias("n_folded"),
    )
    return counts.join(best, "game_id").select(
        "game_id", "n_raw", "n_clean", "n_folded", F.col("b.clean").alias("clean_name")
    )
