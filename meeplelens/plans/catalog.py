"""Jobs over the current catalog and its mechanic sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.functions.columns import finite_or_null, fold_name
from meeplelens.operators import catalog as cat
from meeplelens.operators import mechanic_sets as ms
from meeplelens.operators.stats import exact_quantiles, spearman
from meeplelens.plans.records import current_game_catalog, record_game_mechanic_table


def known_mechanic_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (game_id, mechanics) pairs of known mechanics of current games."""
    return ms.set_members(record_game_mechanic_table(spark, tables_dir, carried=()))


def _catalog(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    return current_game_catalog(spark, tables_dir, fields=fields)


def known_mechanic_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current game's sorted set of known mechanic names."""
    return ms.game_sets(known_mechanic_members(spark, tables_dir))


def rating_by_player_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and mean rating for solo, multiplayer and other player modes."""
    return cat.rating_by_player_mode(_catalog(spark, tables_dir, "min_players", "average_user_rating"))


def player_count_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games per (min_players, max_players) pair, flagging inverted bounds."""
    return cat.player_count_matrix(_catalog(spark, tables_dir, "min_players", "max_players"))


def solo_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of solo-capable games per publication year."""
    return cat.solo_share_by_year(_catalog(spark, tables_dir, "year_published", "min_players"))


def playtime_band_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and mean rating by band of average playing time."""
    return cat.playtime_band_ratings(_catalog(spark, tables_dir, "min_playtime", "max_playtime", "average_user_rating"))


def price_band_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and mean rating per ten-unit price band."""
    return cat.price_band_ratings(_catalog(spark, tables_dir, "price_value", "average_user_rating"))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current games per quarter-point rating bucket."""
    return cat.rating_histogram(_catalog(spark, tables_dir, "average_user_rating"))


RATING_QUANTILE_PS = [0.1, 0.25, 0.5, 0.75, 0.9]


def rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank deciles and quartiles of current ratings."""
    return exact_quantiles(_catalog(spark, tables_dir, "average_user_rating"), "average_user_rating", RATING_QUANTILE_PS)


def catalog_rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and mean rating by year and player mode with all subtotals."""
    return cat.catalog_rating_cube(_catalog(spark, tables_dir, "year_published", "min_players", "average_user_rating"))


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson's r for all 21 pairs of numeric game attributes."""
    return cat.feature_correlation_matrix(_catalog(spark, tables_dir, *cat.CATALOG_SOURCES))


def rank_rating_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman correlation of catalog rank and rating over current games."""
    c = _catalog(spark, tables_dir, "rank", "average_user_rating").select(
        "rank", finite_or_null(F.col("average_user_rating")).alias("rating")
    )
    return spearman(c, "rank", "rating")


def year_ratings_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per publication year with every current game counted once."""
    return cat.year_ratings_by_game(_catalog(spark, tables_dir, "year_published", "name", "average_user_rating"))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles shared by several games once spacing, Unicode form and case are ignored."""
    c = _catalog(spark, tables_dir, "name").where(F.col("name").isNotNull())
    titled = c.select("game_id", fold_name("name").alias("title"))
    return (
        titled.groupBy("title")
        .agg(F.count_distinct("game_id").alias("n_games"), F.sort_array(F.collect_set("game_id")).alias("game_ids"))
        .where(F.col("n_games") >= 2)
    )


def mechanic_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current games holding each pair of known mechanics together."""
    return ms.cooccurrence(known_mechanic_sets(spark, tables_dir))


def mechanic_pair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, confidence and lift of mechanic pairs seen in at least 20 games."""
    members = known_mechanic_members(spark, tables_dir)
    return ms.pair_lift(ms.game_sets(members), members)


def mechanic_rating_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating of games with each mechanic against games without it."""
    return ms.rating_uplift(_catalog(spark, tables_dir, "average_user_rating"), known_mechanic_members(spark, tables_dir))


def mechanic_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price of games with each mechanic against games without it."""
    return ms.price_premium(_catalog(spark, tables_dir, "price_value"), known_mechanic_members(spark, tables_dir))


def mechanic_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, games using each mechanic and their share of the year."""
    return ms.year_trend(_catalog(spark, tables_dir, "year_published"), known_mechanic_members(spark, tables_dir))


def top_mechanics_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most used mechanics of each year, ties kept."""
    return ms.top_mechanics_per_year(mechanic_year_trend(spark, tables_dir))


def top_games_per_mechanic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-ranked current games of every known mechanic."""
    return ms.top_games_per_mechanic(_catalog(spark, tables_dir, "name", "rank"), known_mechanic_members(spark, tables_dir))


def mechanic_ratings_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game-weighted and row-weighted mean rating per known mechanic."""
    return ms.ratings_by_game(record_game_mechanic_table(spark, tables_dir, carried=("average_user_rating",)))


def grouped_rating_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mechanic, rating correlation with price and with playing time."""
    return ms.grouped_correlations(
        _catalog(spark, tables_dir, "average_user_rating", "price_value", "min_playtime", "max_playtime"), known_mechanic_members(spark, tables_dir))


def mechanic_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and mean rating per number of known mechanics."""
    return ms.count_distribution(_catalog(spark, tables_dir, "average_user_rating"), known_mechanic_sets(spark, tables_dir))


def frequent_mechanic_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of up to three mechanics held by at least one percent of games with mechanics."""
    members = known_mechanic_members(spark, tables_dir)
    return ms.frequent_sets(ms.game_sets(members), members)


def mechanic_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules between mechanics with confidence at least one half."""
    return ms.association_rules(frequent_mechanic_sets(spark, tables_dir))
