"""Correlation, normalization and other aggregate statistics as Spark expressions.

All of these are aggregate expressions with partial (map-side) combination, so
only one small row per partition and group crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Pearson's r of ``x`` and ``y`` over rows where both are non-null, and that row count.

    r is null with fewer than two pairs or when either variable is constant
    over the pairs; the constant check uses exact min/max, because the
    centred sums of a constant column can round to a tiny non-zero value.
    Inputs should already be finite (NaN turned into null).
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    raw = F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs)))
    r = F.when((n >= 2) & varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return r, n


def minmax_normalize(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``(v - min) / (max - min)`` for each ``{source: target}`` column.

    Bounds come from one aggregate over all columns, joined back as a single
    broadcast row.  The result is null for null values and when max equals min.
    """
    bounds = df.agg(
        *[F.min(c).alias(f"_lo_{i}") for i, c in enumerate(columns)],
        *[F.max(c).alias(f"_hi_{i}") for i, c in enumerate(columns)],
    )
    out = attach_row(df, bounds)
    for i, (src, dst) in enumerate(columns.items()):
        lo, hi = F.col(f"_lo_{i}"), F.col(f"_hi_{i}")
        out = out.withColumn(dst, F.when(hi > lo, (F.col(src) - lo) / (hi - lo)))
    return out.drop(*[f"_lo_{i}" for i in range(len(columns))], *[f"_hi_{i}" for i in range(len(columns))])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    The single row is broadcast and matched on a constant key, so the plan is
    a broadcast hash join whose small side is proven to be one row.
    """
    key = "_one_row_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )


def mean_finite(c: Column) -> Column:
    """Mean over non-null, non-NaN values; null when there are none."""
    return F.avg(F.when(~F.isnan(c), c))


def count_finite(c: Column) -> Column:
    return F.count(F.when(~F.isnan(c), c))


def exact_quantiles(df: DataFrame, col: str, ps: list[float]) -> DataFrame:
    """Nearest-rank quantiles: per p the smallest v with at least ceil(p * n) values <= v.

    Distinct values are counted, laid out in global order across partitions
    and given cumulative positions (no single task sorts everything); the
    answer for p is the value whose position range holds ceil(p * n).
    Columns: p, value, n.  No rows when there are no values.
    """
    from meeplelens.operators.ordered import with_positions

    vals = df.select(F.col(col).alias("value")).where(
        F.col("value").isNotNull() & ~F.isnan(F.col("value"))
    )
    counts = vals.groupBy("value").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c").alias("n"))
    pos = attach_row(with_positions(counts, [], ["value"], weight="c"), total)
    wanted = F.array(*[F.lit(p).cast("decimal(12,6)") for p in ps])
    def k(p):
        return F.ceil(p * F.col("n"))

    hits = pos.select(
        "value", "n",
        F.explode(F.filter(wanted, lambda p: (k(p) >= F.col("first_pos")) & (k(p) <= F.col("last_pos")))).alias("p"),
    )
    return hits.select(F.col("p").cast("double").alias("p"), "value", "n")


def average_ranks(df: DataFrame, col: str, out: str) -> DataFrame:
    """Ascending rank positions of ``col`` with ties given the mean of their positions.

    Returns one row per distinct value: (``col``, ``out``).
    """
    from meeplelens.operators.ordered import with_positions

    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("c"))
    pos = with_positions(counts, [], [col], weight="c")
    return pos.select(col, ((F.col("first_pos") + F.col("last_pos")) / 2.0).alias(out))


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman's rho of ``x`` and ``y`` over rows where both are present; columns rho, n."""
    pairs = df.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = pairs.join(average_ranks(pairs, x, "_rx"), x).join(average_ranks(pairs, y, "_ry"), y)
    rho, n = pearson(F.col("_rx"), F.col("_ry"))
    return ranked.agg(rho.alias("rho"), n.alias("n"))
