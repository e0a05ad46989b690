"""Top-k per group without sending a hot group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    spread_by: list[str], buckets: int = 32, place: str = "place") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``place``.

    Two rounds: each group is first split into ``buckets`` sub-groups by a
    hash of ``spread_by`` and cut to its top ``k``, then the at most
    ``k * buckets`` survivors per group are ranked.  The result is exact as
    long as ``order`` is total, and no task sorts a whole large group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
    first = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_salt", "_r")
    )
    return first.withColumn(place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
        F.col(place) <= k
    )
