"""Near-duplicate search over sets with banded MinHash.

Each set gets ``bands * rows`` MinHash values (minimum of a seeded hash over
its items); sets sharing all ``rows`` values of some band become candidate
pairs, and only candidates are compared exactly.  A pair with Jaccard J is
a candidate with probability 1 - (1 - J^rows)^bands, so near-identical sets
are almost always found.

Where few items are in most sets, many dissimilar sets share a band too.
Sets that are similar enough also share one of the rarest items of each, so
only those are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meeplelens.session import checkpoint_root


def minhash_signature(items, n: int):
    def smallest(seed: int):
        # One parameter only: Spark would pass an item's position as a second one.
        return F.array_min(F.transform(items, lambda x: F.xxhash64(F.lit(seed), x)))

    return F.array(*[smallest(k) for k in range(n)])


def _rarest_items(sets: DataFrame, threshold: float) -> DataFrame:
    """So many of each set's rarest items that any two sets as similar as ``threshold`` share one: rep, rare."""
    entries = sets.select("rep", F.explode("items").alias("item"))
    uses = entries.groupBy(F.col("item").alias("used")).agg(F.count(F.lit(1)).alias("uses"))
    ordered = entries.join(uses, F.col("item").eqNullSafe(F.col("used"))).groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("uses", "item"))).alias("items"))
    n = F.size("items")
    shared = F.ceil(threshold * n - 1e-9)
    return ordered.select("rep", F.slice("items.item", 1, F.least(n, n - shared + 1).cast("int")).alias("rare"))


def _meetings(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """Each of ``sets(rep, items)`` at every ``place`` where it meets others: one for each band and rare item."""
    marks = F.expr("aggregate(items, 0L, (m, x) -> m | shiftleft(1L, cast(pmod(xxhash64(x), 64) AS INT)))")
    signed = sets.select("rep", "items", marks.alias("marks"), minhash_signature(F.col("items"), bands * rows).alias("sig"))
    found = signed.join(_rarest_items(sets, threshold), "rep").checkpoint()
    buckets = F.array(*[F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
    return found.select("rep", "items", "marks", "rare", F.explode(buckets).alias("bucket")).select(
        "rep", "items", "marks", "bucket", F.explode("rare").alias("item")
    ).select(F.xxhash64("bucket", "item").alias("place"), "rep", "items", "marks")


def _similar_sets(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of different ``sets(rep, items)`` with their exact Jaccard coefficient.

    Sets are compared where they meet, so only similar pairs are passed on.
    """
    met = _meetings(sets, threshold, bands, rows)
    left, right = (met.select("place", *[F.col(c).alias(f"{c}_{side}") for c in ("rep", "items", "marks")]) for side in "ab")
    both = F.size("items_a") + F.size("items_b")
    # Each differing mark stands for at least one item that only one set has.
    differing = F.bit_count(F.col("marks_a").bitwiseXOR(F.col("marks_b")))
    jaccard = F.size(F.array_intersect("items_a", "items_b")) / F.size(F.array_union("items_a", "items_b"))
    return left.join(right, "place").where(
        (F.col("rep_a") < F.col("rep_b")) & ((both - differing) / (both + differing) >= threshold) & (jaccard >= threshold)
    ).select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b"), jaccard.alias("est_jaccard")).distinct()


def near_duplicate_pairs(sets: DataFrame, threshold: float = 0.8, bands: int = 8, rows: int = 5,
                         id_col: str = "game_id", items_col: str = "items") -> DataFrame:
    """Pairs (a < b) with exact Jaccard of at least ``threshold`` among MinHash candidates.

    Games with equal sets are compared as one and only told apart in the
    result.  Columns: ``game_a``, ``game_b`` and ``est_jaccard``.
    """
    checkpoint_root(sets.sparkSession)
    games = sets.select(F.col(id_col).alias("game"), F.array_sort(F.array_distinct(items_col)).alias("items")).checkpoint()
    classes = games.groupBy("items").agg(F.min("game").alias("rep"))
    members = games.join(classes, "items").select("game", "rep")
    pairs = _similar_sets(classes, threshold, bands, rows).unionByName(
        classes.select(F.col("rep").alias("a"), F.col("rep").alias("b"), F.lit(1.0).alias("est_jaccard")))
    both = pairs.join(members.toDF("x", "a"), "a").join(members.toDF("y", "b"), "b")
    return both.where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y"))).select(
        F.least("x", "y").alias("game_a"), F.greatest("x", "y").alias("game_b"), "est_jaccard")
