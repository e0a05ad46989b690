"""Summaries of the current catalog (one row per game)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meeplelens.functions.columns import finite_or_null, midpoint
from meeplelens.operators.stats import pearson


def player_mode(min_players: Column | None = None) -> Column:
    """'solo' for min_players = 1, 'multiplayer' above 1, 'other' for 0, negative or null."""
    if min_players is None:
        min_players = F.col("min_players")
    return (
        F.when(min_players == 1, F.lit("solo"))
        .when(min_players > 1, F.lit("multiplayer"))
        .otherwise(F.lit("other"))
    )


def finite_rating() -> Column:
    return finite_or_null(F.col("average_user_rating"))


def rating_by_player_mode(catalog: DataFrame) -> DataFrame:
    r = finite_rating()
    return catalog.groupBy(player_mode().alias("player_mode")).agg(
        F.count(F.lit(1)).alias("n_games"), F.avg(r).alias("mean_rating"), F.count(r).alias("n_rated")
    )


def player_count_matrix(catalog: DataFrame) -> DataFrame:
    inverted = F.coalesce(F.col("min_players") > F.col("max_players"), F.lit(False))
    return catalog.groupBy("min_players", "max_players").agg(
        F.count(F.lit(1)).alias("n_games"), F.first(inverted).alias("inverted")
    )


def solo_share_by_year(catalog: DataFrame) -> DataFrame:
    return (
        catalog.where(F.col("year_published").isNotNull() & F.col("min_players").isNotNull())
        .groupBy("year_published")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.count_if(F.col("min_players") == 1).cast("long").alias("n_solo"),
            F.count_if(F.col("min_players") > 1).cast("long").alias("n_multi"),
        )
        .withColumn("solo_share", F.col("n_solo") / F.col("n_games"))
    )


def playtime_band(m: Column) -> Column:
    return (
        F.when(m.isNull(), F.lit("unknown"))
        .when(m < 30, F.lit("under_30"))
        .when(m < 60, F.lit("30_to_59"))
        .when(m < 120, F.lit("60_to_119"))
        .otherwise(F.lit("120_plus"))
    )


def playtime_band_ratings(catalog: DataFrame) -> DataFrame:
    m = midpoint()
    r = finite_rating()
    return catalog.groupBy(playtime_band(m).alias("band")).agg(
        F.count(F.lit(1)).alias("n_games"), F.avg(r).alias("mean_rating"), F.avg(m).alias("mean_midpoint")
    )


def price_band_ratings(catalog: DataFrame) -> DataFrame:
    band = (F.floor(F.col("price_value") / 10) * 10).cast("double")
    return catalog.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n_games"),
        F.avg(finite_rating()).alias("mean_rating"),
        F.avg("price_value").alias("mean_price"),
    )


def rating_histogram(catalog: DataFrame) -> DataFrame:
    r = F.col("average_user_rating")
    usable = catalog.where(r.isNotNull() & ~F.isnan(r) & (r >= 0) & (r <= 5))
    bucket = F.least(F.floor(r * 4) / 4, F.lit(4.75)).cast("double")
    return usable.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_games"))


def catalog_rating_cube(catalog: DataFrame) -> DataFrame:
    """Counts and mean rating by year and player mode with all subtotals (a cube)."""
    r = finite_rating()
    return (
        catalog.withColumn("player_mode", player_mode())
        .cube("year_published", "player_mode")
        .agg(
            F.grouping("year_published").cast("boolean").alias("all_years"),
            F.grouping("player_mode").cast("boolean").alias("all_modes"),
            F.count(F.lit(1)).alias("n_games"),
            F.avg(r).alias("mean_rating"),
        )
        .select("year_published", "player_mode", "all_years", "all_modes", "n_games", "mean_rating")
    )


# Catalog columns the correlation matrix reads.
CATALOG_SOURCES = (
    "average_user_rating", "price_value", "min_playtime", "max_playtime", "min_players", "max_players",
    "num_user_ratings", "rank",
)

FEATURES = (
    "average_user_rating", "max_players", "midpoint", "min_players", "num_user_ratings", "price_value", "rank",
)


def feature_correlation_matrix(catalog: DataFrame) -> DataFrame:
    """Pearson's r for every pair of numeric attributes, in one aggregation pass."""
    vals = catalog.select(
        *[
            finite_or_null(midpoint() if f == "midpoint" else F.col(f).cast("double")).alias(f)
            for f in FEATURES
        ]
    )
    names = sorted(FEATURES)
    aggs, pairs = [], []
    for i, x in enumerate(names):
        for y in names[i + 1:]:
            r, n = pearson(F.col(x), F.col(y))
            k = len(pairs)
            aggs += [r.alias(f"r{k}"), n.alias(f"n{k}")]
            pairs.append((x, y))
    wide = vals.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"r{k}").alias("r"), F.col(f"n{k}").alias("n"))
            for k, (x, y) in enumerate(pairs)
        ]
    )
    return wide.select(F.inline(rows))


def year_ratings_by_game(catalog: DataFrame, min_games: int = 3) -> DataFrame:
    r = finite_rating()
    return (
        catalog.where(F.col("year_published").isNotNull())
        .groupBy("year_published")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.count_distinct("name").alias("n_names"),
            F.avg(r).alias("mean_rating"),
            F.count(r).alias("n_rated"),
        )
        .where(F.col("n_games") >= min_games)
    )
