"""Jobs over the per-game record feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens import sinks
from meeplelens.operators.joins import resolve_mechanics
from meeplelens.plans.pages import mechanics_dimension
from meeplelens.session import fresh_dir
from meeplelens.sources import records as rec
from meeplelens.sources import tables
from meeplelens.sources.dictionary import UNKNOWN


def record_feed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed once per record, partitioned by polling day, and read it back."""
    path = fresh_dir(spark, "record_feed_landing")
    rec.land_records(tables.game_records(spark, tables_dir), path)
    return spark.read.parquet(path).select(*rec.RECORD_COLUMNS, "day")


def record_validation(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Records breaking a sanity rule, one row per broken rule; the whole records are stored in ``quarantine``."""
    records = tables.game_records(spark, tables_dir)
    if quarantine:
        sinks.write_table(rec.failing_records(records), quarantine)
    return rec.rule_violations(records)


def current_game_catalog(spark: SparkSession, tables_dir: str, fields=None) -> DataFrame:
    """One current, cleaned row per game from the record feed.

    ``fields`` names the catalog columns a caller needs (all by default), so
    jobs over a few attributes read and shuffle only those.
    """
    return rec.current_catalog(tables.game_records(spark, tables_dir), fields)


RGM_CARRIED = ("name", "year_published", "average_user_rating", "rank")


def record_game_mechanics(catalog: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per mechanic entry of each current game, resolved to a name.

    Carries those of name, year_published, average_user_rating and rank that
    the catalog holds.
    """
    carried = [c for c in RGM_CARRIED if c in catalog.columns]
    entries = catalog.select(
        "game_id", *carried, F.posexplode("mechanic_ids").alias("position", "mechanic_id"),
    ).withColumn("position", F.col("position").cast("int"))
    return resolve_mechanics(entries, dim).select(
        "game_id", "position", "mechanic_id", "mechanics", *carried,
    )


def record_game_mechanic_table(spark: SparkSession, tables_dir: str, carried=RGM_CARRIED) -> DataFrame:
    """Game-mechanic rows of the current catalog."""
    catalog = current_game_catalog(spark, tables_dir, fields=[*carried, "mechanic_ids"])
    return record_game_mechanics(catalog, mechanics_dimension(spark, tables_dir))


def unresolved_mechanic_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids cited by current games but missing from the dictionary, with their reach."""
    rows = record_game_mechanic_table(spark, tables_dir, carried=("rank",)).where(F.col("mechanics") == UNKNOWN)
    return rows.groupBy("mechanic_id").agg(
        F.count_distinct("game_id").alias("n_games"),
        F.count(F.lit(1)).alias("n_entries"),
        F.min("rank").alias("best_rank"),
    )
