"""The catalog reports over the game-mechanic table.

The game-mechanic table has one row per mechanic entry of each listed game, so
games without mechanics never appear and a game weighs once per entry.  Each
report states which columns identify a game for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meeplelens.functions.columns import finite_or_null, midpoint, parse_price
from meeplelens.operators.stats import minmax_normalize, pearson
from meeplelens.sources.dictionary import UNKNOWN

TOP_GAME_KEYS = ("name", "rank", "min_players", "max_players", "min_playtime", "max_playtime", "price")


def top_games(gm: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked games with the sorted list of their mechanic names.

    Rows agreeing on the seven key columns form one game (null equals null);
    its list keeps repeats and 'UNKNOWN'.  Null ranks sort first; the other
    keys break ties.  Planned as a top-k (no full sort).
    """
    grouped = gm.groupBy(*TOP_GAME_KEYS).agg(F.sort_array(F.collect_list("mechanics")).alias("mechanics"))
    order_keys = ("rank", "name", "min_players", "max_players", "min_playtime", "max_playtime", "price")
    order = [F.col(c).asc_nulls_first() for c in order_keys]
    return grouped.orderBy(*order).limit(k)


def correlation_triples(gm: DataFrame) -> DataFrame:
    """Distinct (rating, price text, playing-time midpoint) triples with the parsed price."""
    return (
        gm.select(
            "average_user_rating",
            "price",
            midpoint("min_playtime", "max_playtime").alias("average_playtime"),
        )
        .distinct()
        .withColumn("price_value", parse_price("price"))
    )


def rating_correlations(gm: DataFrame) -> DataFrame:
    """Pearson's r of rating with parsed price and with playing-time midpoint.

    Computed over the distinct value triples, so equal triples count once.
    One row; a correlation is null with fewer than two usable triples or a
    constant variable.
    """
    t = correlation_triples(gm)
    rating = finite_or_null(F.col("average_user_rating"))
    price_r, _ = pearson(rating, F.col("price_value"))
    play_r, _ = pearson(rating, finite_or_null(F.col("average_playtime")))
    return t.agg(price_r.alias("price_corr"), play_r.alias("playtime_corr"))


def minmax_normalized_series(gm: DataFrame) -> DataFrame:
    """The correlation triples with each variable rescaled to [0, 1]."""
    t = correlation_triples(gm).withColumn(
        "rating_value", finite_or_null(F.col("average_user_rating"))
    ).withColumn("playtime_value", finite_or_null(F.col("average_playtime")))
    normed = minmax_normalize(
        t,
        {"rating_value": "rating_norm", "price_value": "price_norm", "playtime_value": "playtime_norm"},
    )
    return normed.select(
        "average_user_rating", "price", "average_playtime", "rating_norm", "price_norm", "playtime_norm"
    )


def player_mode_counts(gm: DataFrame) -> DataFrame:
    """Multiplayer-only games against solo-capable games.

    A game is a distinct (name, rank, min_players, max_players); solo means
    min_players = 1, multiplayer min_players > 1, anything else neither.
    """
    games = gm.select("name", "rank", "min_players", "max_players").distinct()
    return games.agg(
        F.count_if(F.col("min_players") > 1).cast("long").alias("multiplayer_count"),
        F.count_if(F.col("min_players") == 1).cast("long").alias("solo_count"),
    )


def mechanic_popularity(gm: DataFrame) -> DataFrame:
    """Rows per mechanic name, most frequent first; 'UNKNOWN' collects unresolved ids."""
    return (
        gm.groupBy("mechanics")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("mechanics").asc())
    )


def mechanic_ratings(gm: DataFrame, min_count: int = 3) -> DataFrame:
    """Mean rating per known mechanic with at least ``min_count`` rows, best first.

    Rows with a null rating count toward the threshold but not the mean.
    """
    return (
        gm.where(F.col("mechanics") != UNKNOWN)
        .groupBy("mechanics")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("average_user_rating").alias("average_rating"))
        .where(F.col("count") >= min_count)
        .orderBy(F.col("average_rating").desc_nulls_last(), F.col("mechanics").asc())
    )


def year_ratings(gm: DataFrame, min_count: int = 3) -> DataFrame:
    """Years with at least ``min_count`` distinct names, by mean rating, best first.

    The count is of distinct names (a null name is one value) while the mean
    is over all rows of the year, so a game weighs once per mechanic entry.
    Two-level aggregation: per (year, name) then per year, both with partial
    combination, so a year holding most rows does not land whole in one task.
    """
    per_name = (
        gm.where(F.col("year_published").isNotNull())
        .groupBy("year_published", "name")
        .agg(F.sum("average_user_rating").alias("s"), F.count("average_user_rating").alias("c"))
    )
    return (
        per_name.groupBy("year_published")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.try_divide(F.sum("s"), F.sum("c")).alias("average_rating"),
        )
        .where(F.col("count") >= min_count)
        .orderBy(F.col("average_rating").desc_nulls_last(), F.col("year_published").asc())
    )
