"""Bounded-memory summaries of the whole record feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.operators.stats import attach_row
from meeplelens.sources import tables

APPROX_PS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# Rank error of the percentile sketch is 1 / accuracy of n.
PERCENTILE_ACCURACY = 10_000

# HLL sketch size 2^14: relative standard error about 0.8 %.
HLL_LG_K = 14


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of every observed rating, from one mergeable sketch."""
    r = F.col("average_user_rating")
    recs = (
        tables.game_records(spark, tables_dir)
        .select("record_id", "average_user_rating")
        .dropDuplicates(["record_id"])
        .where(r.isNotNull() & ~F.isnan(r))
    )
    agg = recs.agg(
        F.percentile_approx("average_user_rating", APPROX_PS, PERCENTILE_ACCURACY).alias("v"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_PS]).alias("p"), F.col("v").alias("value"))
    return agg.select(F.inline(pairs), "n").select("p", "value", "n")


def approx_distinct_games_per_mechanic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct games per mechanic id, from per-id HLL sketches.

    Sketches merge across partitions, so memory per id is fixed whatever the
    number of games; the set of ids itself is exact.
    """
    entries = tables.game_records(spark, tables_dir).select(
        "game_id", F.explode(F.col("mechanics.id")).alias("mechanic_id")
    ).where(F.col("mechanic_id").isNotNull())
    return entries.groupBy("mechanic_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("game_id", HLL_LG_K)).alias("est_games")
    )


def approx_heavy_mechanics(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Mechanic ids making up at least ``share`` of all mechanic entries.

    Entry counts per id are exact: a partial hash aggregation in one pass,
    whose memory is bounded by the number of distinct ids and spills to disk
    beyond it; the total comes from the same counts.
    """
    entries = (
        tables.game_records(spark, tables_dir)
        .select("record_id", "mechanics")
        .dropDuplicates(["record_id"])
        .select(F.explode(F.col("mechanics.id")).alias("mechanic_id"))
        .where(F.col("mechanic_id").isNotNull())
    )
    counts = entries.groupBy("mechanic_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count").alias("N"))
    return attach_row(counts, total).where(F.col("est_count") >= F.col("N") * F.lit(share)).select(
        "mechanic_id", "est_count"
    )
