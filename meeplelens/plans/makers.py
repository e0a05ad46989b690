"""Reports on the publishers and designers credited for the current games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meeplelens import sinks
from meeplelens.plans.records import current_game_catalog
from meeplelens.sources import tables


def _credited(spark: SparkSession, tables_dir: str, role: str) -> DataFrame:
    """(maker_id, game_id) of every game credited to a maker in ``role``, each pair once."""
    credits = tables.read_table(spark, tables_dir, tables.GAME_CREDITS)
    return credits.where((F.col("role") == role) & F.col("maker_id").isNotNull()).select("maker_id", "game_id").distinct()


def _maker_names(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    makers = tables.read_table(spark, tables_dir, tables.MAKERS)
    return makers.dropDuplicates(["maker_id"]).select("maker_id", F.col("name").alias(out))


def _rating() -> F.Column:
    """The rating, null instead of NaN."""
    return F.when(~F.isnan("average_user_rating"), F.col("average_user_rating"))


def publisher_rating_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publishers with at least three current games, by mean rating; written as CSV when ``output`` is given.

    Games are counted per publisher before names are joined, so a publisher
    of very many games costs one partial row per partition.
    """
    games = current_game_catalog(spark, tables_dir, fields=["average_user_rating"])
    report = (
        _credited(spark, tables_dir, "publisher").join(games, "game_id")
        .groupBy("maker_id").agg(F.count(F.lit(1)).alias("count"), F.avg(_rating()).alias("average_rating"))
        .where(F.col("count") >= 3)
        .join(_maker_names(spark, tables_dir, "publisher"), "maker_id")
        .select("maker_id", "publisher", "count", "average_rating")
        .orderBy(F.col("average_rating").desc_nulls_last(), "maker_id")
    )
    if output:
        sinks.write_csv_report(report, output)
    return report


def designer_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each designer's game, how many games the designer had in earlier years and their mean rating.

    Earlier games are summed per designer and year, so the window runs over
    the years of a designer, not over the games.
    """
    games = current_game_catalog(spark, tables_dir, fields=["year_published", "average_user_rating"])
    credited = _credited(spark, tables_dir, "designer").join(
        games.where(F.col("year_published").isNotNull()), "game_id"
    ).join(_maker_names(spark, tables_dir, "designer"), "maker_id")
    per_year = credited.groupBy("maker_id", "year_published").agg(
        F.count(F.lit(1)).alias("n"), F.count(_rating()).alias("rated"), F.sum(_rating()).alias("total"))
    earlier = Window.partitionBy("maker_id").orderBy("year_published").rowsBetween(Window.unboundedPreceding, -1)
    before = per_year.select(
        "maker_id", "year_published",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier"),
        F.try_divide(F.sum("total").over(earlier), F.sum("rated").over(earlier)).alias("earlier_rating"),
    )
    return credited.join(before, ["maker_id", "year_published"]).select(
        "maker_id", "game_id", "designer", "year_published", F.col("average_user_rating").alias("rating"),
        "n_earlier", "earlier_rating",
    )
