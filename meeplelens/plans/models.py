"""Jobs that sample, cluster, fit and graph the current catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.functions.columns import finite_or_null, midpoint
from meeplelens.operators import graph, models, similarity
from meeplelens.operators import mechanic_sets as ms
from meeplelens.operators.ordered import with_positions
from meeplelens.plans.catalog import known_mechanic_members
from meeplelens.plans.records import current_game_catalog
from meeplelens.session import fresh_dir


def mechanic_graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of known mechanics in the co-occurrence graph weighted by shared games."""
    members = known_mechanic_members(spark, tables_dir)
    nodes = members.select(F.col("mechanics").alias("node")).distinct()
    edges = ms.cooccurrence(ms.game_sets(members)).select(
        F.col("mechanic_a").alias("a"), F.col("mechanic_b").alias("b"), F.col("n_games").cast("double").alias("w")
    )
    pr = graph.pagerank(nodes, edges)
    return pr.select(F.col("node").alias("mechanics"), "score", "degree")


def mechanic_graph_components(spark: SparkSession, tables_dir: str, min_games: int = 20) -> DataFrame:
    """Components of mechanics linked by pairs shared by at least ``min_games`` games."""
    members = known_mechanic_members(spark, tables_dir)
    nodes = members.select(F.col("mechanics").alias("node")).distinct()
    strong = ms.cooccurrence(ms.game_sets(members)).where(F.col("n_games") >= min_games).select(
        F.col("mechanic_a").alias("a"), F.col("mechanic_b").alias("b")
    )
    labels = graph.connected_components(nodes, strong)
    degree = strong.select(F.col("a").alias("node")).unionByName(strong.select(F.col("b").alias("node"))).groupBy(
        "node"
    ).agg(F.count(F.lit(1)).alias("degree"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").join(degree, "node", "left").select(
        F.col("node").alias("mechanics"), "component", "size", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )


CLUSTER_FEATURES = ["average_user_rating", "price_value", "midpoint", "min_players"]


def game_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Eight k-means clusters of current games on standardized rating, price, playing time and players."""
    c = current_game_catalog(
        spark, tables_dir, fields=["average_user_rating", "price_value", "min_playtime", "max_playtime", "min_players"]
    ).select(
        "game_id",
        finite_or_null(F.col("average_user_rating")).alias("average_user_rating"),
        finite_or_null(F.col("price_value")).alias("price_value"),
        finite_or_null(midpoint()).alias("midpoint"),
        F.col("min_players").cast("double").alias("min_players"),
    ).dropna()
    z = models.standardized(c, CLUSTER_FEATURES)
    return models.kmeans_fixed_point(z, CLUSTER_FEATURES, k).select("game_id", F.col("cluster").cast("int"))


LINEAR_TERMS = ["price_value", "midpoint", "min_players", "max_players"]


def rating_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of rating on price, playing time and player counts."""
    c = current_game_catalog(
        spark, tables_dir,
        fields=["average_user_rating", "price_value", "min_playtime", "max_playtime", "min_players", "max_players"],
    ).select(
        finite_or_null(F.col("average_user_rating")).alias("y"),
        finite_or_null(F.col("price_value")).alias("price_value"),
        finite_or_null(midpoint()).alias("midpoint"),
        F.col("min_players").cast("double").alias("min_players"),
        F.col("max_players").cast("double").alias("max_players"),
    ).dropna()
    coefs, n, r2 = models.least_squares(c, "y", LINEAR_TERMS)
    rows = [(t, float(b), int(n), float(r2)) for t, b in zip(["intercept", *LINEAR_TERMS], coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint, r2 double")


def _is_held_out(game_id):
    first = F.substring(game_id, 1, 1)
    return first.rlike("^[0-9AB]$")


def rating_prediction_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train a rating predictor on most rated games and score the held-out ones.

    Held out: rated games whose id starts with a digit, 'A' or 'B'.  The
    fitted pipeline is saved to ``model_dir`` (a new folder by default).
    """
    catalog = current_game_catalog(
        spark, tables_dir,
        fields=["average_user_rating", "price_value", "min_players", "max_players", "year_published",
                "num_user_ratings", "rank", "min_playtime", "max_playtime"],
    )
    sets = ms.game_sets(known_mechanic_members(spark, tables_dir))
    feats = catalog.join(sets, "game_id", "left").select(
        "game_id",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("average_user_rating").alias("label"),
        # Missing values become -1, a value no attribute takes, which trees can split on.
        *[F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(-1.0)).alias(c)
          for c in ["price_value", "min_players", "max_players", "year_published", "num_user_ratings", "rank"]],
        F.coalesce(finite_or_null(midpoint()), F.lit(-1.0)).alias("midpoint"),
    ).where(F.col("label").isNotNull() & ~F.isnan("label"))
    train = feats.where(~_is_held_out(F.col("game_id")))
    held = feats.where(_is_held_out(F.col("game_id")))
    fitted = models.rating_predictor(train).fit(train)
    fitted.write().overwrite().save(model_dir or os.path.join(fresh_dir(spark, "rating_prediction_model"), "model"))
    return fitted.transform(held).select("game_id", F.col("predicted").cast("double"), F.col("label").alias("actual"))


def stratified_sample(catalog: DataFrame, stratum: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * n) games from each stratum of n games, uniformly at random.

    Each game gets a seeded pseudo-random key; games are ordered by key within
    their stratum across partitions (no stratum sorted in one task) and the
    first ceil(fraction * n) positions are kept.
    """
    keyed = catalog.select("game_id", stratum, F.xxhash64(F.lit(seed), "game_id").alias("_key"))
    sizes = keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    positioned = with_positions(keyed, [stratum], ["_key", "game_id"])
    quota = F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(fraction).cast("decimal(10,6)"))
    joined = positioned.join(
        sizes.withColumnRenamed(stratum, "_s"), positioned[stratum].eqNullSafe(F.col("_s"))
    )
    return joined.where(F.col("first_pos") <= quota).select("game_id", stratum)


def stratified_game_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A ten percent sample of current games, stratified by publication year."""
    return stratified_sample(current_game_catalog(spark, tables_dir, fields=["year_published"]), "year_published", 0.1, seed)


def similar_games_approx(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Near-duplicate games by known mechanics, via banded MinHash (sets of 3 or more)."""
    sets = ms.game_sets(known_mechanic_members(spark, tables_dir)).where(F.size("items") >= 3)
    return similarity.near_duplicate_pairs(sets, threshold=threshold)
