"""Analytics over each current game's set of known mechanics.

A game's set is the distinct resolved names of its entries other than
'UNKNOWN'.  Pairs and triples are generated inside one game's set with array
functions; their number per game is bounded by the dictionary size, not by
the data, and counts then combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meeplelens.functions.columns import finite_or_null, midpoint
from meeplelens.operators.ranking import top_k_per_group
from meeplelens.operators.stats import attach_row, pearson
from meeplelens.sources.dictionary import UNKNOWN


def set_members(rgm: DataFrame) -> DataFrame:
    """Distinct (game_id, mechanics) pairs of known mechanics."""
    return rgm.where(F.col("mechanics") != UNKNOWN).select("game_id", "mechanics").distinct()


def game_sets(members: DataFrame) -> DataFrame:
    """One row per game with a non-empty set: ``items`` sorted by code point."""
    return members.groupBy("game_id").agg(F.sort_array(F.collect_list("mechanics")).alias("items"))


def _pairs(items: Column) -> Column:
    n = F.size(items)
    return F.when(
        n >= 2,
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), n - 2),
                lambda i: F.transform(
                    F.slice(items, i + 2, n - i - 1),
                    lambda b: F.array(F.element_at(items, i + 1), b),
                ),
            )
        ),
    ).otherwise(F.array().cast("array<array<string>>"))


def _triples(items: Column) -> Column:
    n = F.size(items)
    return F.when(
        n >= 3,
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), n - 3),
                lambda i: F.flatten(
                    F.transform(
                        F.sequence(i + 1, n - 2),
                        lambda j: F.transform(
                            F.slice(items, j + 2, n - j - 1),
                            lambda c: F.array(F.element_at(items, i + 1), F.element_at(items, j + 1), c),
                        ),
                    )
                ),
            )
        ),
    ).otherwise(F.array().cast("array<array<string>>"))


def cooccurrence(sets: DataFrame) -> DataFrame:
    """Games holding each unordered pair of different known mechanics."""
    pairs = sets.select(F.explode(_pairs(F.col("items"))).alias("p"))
    return pairs.groupBy(
        F.col("p")[0].alias("mechanic_a"), F.col("p")[1].alias("mechanic_b")
    ).agg(F.count(F.lit(1)).alias("n_games"))


def single_counts(members: DataFrame) -> DataFrame:
    return members.groupBy("mechanics").agg(F.count(F.lit(1)).alias("n_holding"))


def pair_lift(sets: DataFrame, members: DataFrame, min_games: int = 20) -> DataFrame:
    """Support, confidences and lift of pairs seen in at least ``min_games`` games."""
    n_sets = sets.agg(F.count(F.lit(1)).alias("N"))
    singles = single_counts(members)
    a = singles.select(F.col("mechanics").alias("mechanic_a"), F.col("n_holding").alias("n_a"))
    b = singles.select(F.col("mechanics").alias("mechanic_b"), F.col("n_holding").alias("n_b"))
    strong = cooccurrence(sets).where(F.col("n_games") >= min_games).join(a, "mechanic_a").join(b, "mechanic_b")
    out = attach_row(strong, n_sets)
    return out.select(
        "mechanic_a", "mechanic_b", "n_games",
        (F.col("n_games") / F.col("N")).alias("support"),
        (F.col("n_games") / F.col("n_a")).alias("conf_a_b"),
        (F.col("n_games") / F.col("n_b")).alias("conf_b_a"),
        (F.col("n_games") * F.col("N") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def rating_uplift(catalog: DataFrame, members: DataFrame) -> DataFrame:
    """Mean rating of rated games with each mechanic against rated games without it."""
    rated = catalog.select("game_id", finite_or_null(F.col("average_user_rating")).alias("r")).where(
        F.col("r").isNotNull()
    )
    totals = rated.agg(F.count(F.lit(1)).alias("n_all"), F.sum("r").alias("s_all"))
    per = members.join(rated, "game_id").groupBy("mechanics").agg(
        F.count(F.lit(1)).alias("n_with"), F.sum("r").alias("s_with"), F.avg("r").alias("mean_with")
    )
    out = attach_row(per, totals)
    n_without = F.col("n_all") - F.col("n_with")
    mean_without = F.when(n_without > 0, (F.col("s_all") - F.col("s_with")) / n_without)
    return out.select(
        "mechanics", "n_with", "mean_with", n_without.alias("n_without"), mean_without.alias("mean_without"),
        (F.col("mean_with") - mean_without).alias("uplift"),
    )


def price_premium(catalog: DataFrame, members: DataFrame) -> DataFrame:
    """Mean price of priced games with each mechanic against priced games without it."""
    priced = catalog.select("game_id", finite_or_null(F.col("price_value")).alias("p")).where(
        F.col("p").isNotNull()
    )
    totals = priced.agg(F.count(F.lit(1)).alias("n_all"), F.sum("p").alias("s_all"))
    per = members.join(priced, "game_id").groupBy("mechanics").agg(
        F.count(F.lit(1)).alias("n_with"), F.sum("p").alias("s_with"), F.avg("p").alias("mean_price_with")
    )
    out = attach_row(per, totals)
    n_without = F.col("n_all") - F.col("n_with")
    mean_without = F.when(n_without > 0, (F.col("s_all") - F.col("s_with")) / n_without)
    return out.select(
        "mechanics", "n_with", "mean_price_with", n_without.alias("n_without"),
        mean_without.alias("mean_price_without"), (F.col("mean_price_with") - mean_without).alias("premium"),
    )


def year_trend(catalog: DataFrame, members: DataFrame) -> DataFrame:
    """Per (year, mechanic): games using it and their share of the year's games."""
    dated = catalog.where(F.col("year_published").isNotNull()).select("game_id", "year_published")
    year_games = dated.groupBy("year_published").agg(F.count(F.lit(1)).alias("year_games"))
    per = members.join(dated, "game_id").groupBy("year_published", "mechanics").agg(
        F.count(F.lit(1)).alias("n_games")
    )
    return per.join(year_games, "year_published").select(
        "year_published", "mechanics", "n_games", "year_games",
        (F.col("n_games") / F.col("year_games")).alias("share"),
    )


def top_mechanics_per_year(trend: DataFrame, places: int = 3) -> DataFrame:
    """Dense-ranked most used mechanics per year, ties kept.

    A year holds at most one row per dictionary entry, so the window per
    year is bounded by the dictionary size.
    """
    w = Window.partitionBy("year_published").orderBy(F.col("n_games").desc())
    return (
        trend.withColumn("place", F.dense_rank().over(w))
        .where(F.col("place") <= places)
        .select("year_published", "mechanics", "n_games", F.col("place").cast("int"))
    )


def top_games_per_mechanic(catalog: DataFrame, members: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-ranked games holding each mechanic (rank, then game_id)."""
    ranked = catalog.where(F.col("rank").isNotNull()).select("game_id", "name", "rank")
    rows = members.join(ranked, "game_id")
    top = top_k_per_group(
        rows, ["mechanics"], [F.col("rank").asc(), F.col("game_id").asc()], k, spread_by=["game_id"]
    )
    return top.select("mechanics", F.col("place").cast("int"), "game_id", "name", "rank")


def ratings_by_game(rgm: DataFrame, min_games: int = 3) -> DataFrame:
    """Per mechanic: mean rating with each game once, beside the per-row mean."""
    per_game = (
        rgm.where(F.col("mechanics") != UNKNOWN)
        .groupBy("mechanics", "game_id")
        .agg(F.first("average_user_rating").alias("r"), F.count(F.lit(1)).alias("rows"))
    )
    weighted = F.when(F.col("r").isNotNull(), F.col("r") * F.col("rows"))
    return (
        per_game.groupBy("mechanics")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.avg("r").alias("game_mean"),
            F.try_divide(F.sum(weighted), F.sum(F.when(F.col("r").isNotNull(), F.col("rows")))).alias("row_mean"),
        )
        .where(F.col("n_games") >= min_games)
    )


def grouped_correlations(catalog: DataFrame, members: DataFrame) -> DataFrame:
    """Per mechanic, Pearson's r of rating with price and with playing-time midpoint."""
    vals = catalog.select(
        "game_id",
        finite_or_null(F.col("average_user_rating")).alias("r"),
        finite_or_null(F.col("price_value")).alias("p"),
        finite_or_null(midpoint()).alias("m"),
    )
    rows = members.join(vals, "game_id")
    pr, pn = pearson(F.col("r"), F.col("p"))
    mr, mn = pearson(F.col("r"), F.col("m"))
    return rows.groupBy("mechanics").agg(
        pr.alias("price_corr"), pn.alias("n_price"), mr.alias("playtime_corr"), mn.alias("n_playtime")
    )


def count_distribution(catalog: DataFrame, sets: DataFrame) -> DataFrame:
    """Games and mean rating per number of distinct known mechanics (0 included)."""
    sizes = sets.select("game_id", F.size("items").alias("k"))
    r = finite_or_null(F.col("average_user_rating"))
    return (
        catalog.join(sizes, "game_id", "left")
        .groupBy(F.coalesce(F.col("k"), F.lit(0)).cast("int").alias("k"))
        .agg(F.count(F.lit(1)).alias("n_games"), F.avg(r).alias("mean_rating"))
    )


def frequent_sets(sets: DataFrame, members: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All sets of 1 to 3 known mechanics held together by at least ``min_support`` of the sets.

    Apriori: only frequent single mechanics enter the pair and triple
    generation, and each level is one counted aggregation.
    """
    n_sets = sets.agg(F.count(F.lit(1)).alias("N"))

    def keep(counts: DataFrame) -> DataFrame:
        return attach_row(counts, n_sets).where(F.col("n_games") >= F.col("N") * F.lit(min_support))

    ones = keep(
        members.groupBy(F.array("mechanics").alias("items")).agg(F.count(F.lit(1)).alias("n_games"))
    )
    frequent_names = ones.select(F.col("items")[0].alias("mechanics"))
    pruned = game_sets(members.join(frequent_names, "mechanics", "left_semi"))
    twos = keep(
        pruned.select(F.explode(_pairs(F.col("items"))).alias("items"))
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("n_games"))
    )
    threes = keep(
        pruned.select(F.explode(_triples(F.col("items"))).alias("items"))
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("n_games"))
    )
    return ones.unionByName(twos).unionByName(threes).select(
        "items", F.size("items").cast("int").alias("size"), "n_games",
        (F.col("n_games") / F.col("N")).alias("support"),
    )


def association_rules(freq: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Rules X -> y from frequent sets of size 2 or 3 with confidence at least ``min_confidence``."""
    big = freq.where(F.col("size") >= 2).select("items", F.col("n_games"))
    rules = big.select(
        "items", "n_games", F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_except("items", F.array("consequent")))
    ante = freq.select(F.col("items").alias("antecedent"), F.col("n_games").alias("n_x"))
    single = freq.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("support_y")
    )
    return (
        rules.join(ante, "antecedent")
        .join(single, "consequent")
        .withColumn("confidence", F.col("n_games") / F.col("n_x"))
        .where(F.col("confidence") >= min_confidence)
        .select("antecedent", "consequent", "n_games", "confidence",
                (F.col("confidence") / F.col("support_y")).alias("lift"))
    )
