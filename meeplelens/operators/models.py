"""Models over the current catalog: k-means clusters, least squares, rating prediction.

Heavy lifting stays in Spark: sufficient statistics are one aggregation
pass, k-means is Spark ML's distributed Lloyd iteration, and the predictor
is a Spark ML pipeline.  Only fixed-size summaries (k centroids, a d x d
matrix) reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meeplelens.operators.stats import attach_row
from meeplelens.session import checkpoint_root

ROWS_PER_TASK = 250_000


def standardized(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each column as (v - mean) / population std, or 0 where the std is 0."""
    stats = df.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols]
    )
    out = attach_row(df, stats)
    for c in cols:
        m, s = F.col(f"_m_{c}"), F.col(f"_s_{c}")
        out = out.withColumn(c, F.when(s > 0, (F.col(c) - m) / s).otherwise(F.lit(0.0)))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def _nearest(cols: list[str], centers: list[list[float]]):
    """0-based index of the nearest centre by exact squared distance (first on ties)."""
    dists = F.array(*[
        sum((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, center))
        for center in centers
    ])
    return F.array_position(dists, F.array_min(dists)).cast("int") - 1


def kmeans_fixed_point(df: DataFrame, cols: list[str], k: int = 8, seed: int = 7,
                       max_refine: int = 100) -> DataFrame:
    """Assign rows of standardized ``cols`` to ``k`` clusters at a k-means fixed point.

    Spark ML's k-means finds the clustering; exact Lloyd steps (centroid =
    mean of its rows, row -> nearest centroid by exact squared distance)
    then run until no assignment changes.  Adds ``cluster``.

    Every task of every step reports to the driver, and there may be hundreds
    of steps, so rows are first gathered into as few partitions as they fill.
    """
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint()
    rows = rows.coalesce(1 + rows.count() // ROWS_PER_TASK)
    feats = VectorAssembler(inputCols=cols, outputCol="_features").transform(rows)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="_features", predictionCol="cluster").fit(feats)
    assigned = model.transform(feats).drop("_features").checkpoint()
    for _ in range(max_refine):
        centers = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).orderBy("cluster").collect()
        table = [[r[c] for c in cols] for r in centers]
        ids = [r["cluster"] for r in centers]
        nxt = assigned.withColumn("_old", F.col("cluster")).withColumn(
            "cluster", F.element_at(F.array(*[F.lit(i) for i in ids]), _nearest(cols, table) + 1)
        ).checkpoint()
        changed = nxt.where(F.col("cluster") != F.col("_old")).limit(1).count()
        assigned = nxt.drop("_old")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"clusters still change after {max_refine} refinements")
    return assigned


def least_squares(df: DataFrame, y: str, xs: list[str]) -> tuple[list[float], int, float]:
    """Ordinary least squares of ``y`` on ``xs`` with an intercept.

    Two aggregation passes: means, then centred cross products.  Returns
    (intercept and slopes, n, r2); raises ValueError on a rank-deficient design.
    """
    means = df.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias(y), *[F.avg(x).alias(x) for x in xs]).first()
    n = means["n"]
    if n == 0:
        raise ValueError("no rows to fit")
    centred = df.select(
        (F.col(y) - F.lit(means[y])).alias("_y"), *[(F.col(x) - F.lit(means[x])).alias(x) for x in xs]
    )
    prods = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for i, a in enumerate(xs) for b in xs[i:]]
    prods += [F.sum(F.col(x) * F.col("_y")).alias(f"{x}*y") for x in xs]
    sums = centred.agg(*prods, F.sum(F.col("_y") * F.col("_y")).alias("yy")).first()
    d = len(xs)
    sxx = np.zeros((d, d))
    for i, a in enumerate(xs):
        for j in range(i, d):
            sxx[i, j] = sxx[j, i] = sums[f"{a}*{xs[j]}"]
    sxy = np.array([sums[f"{x}*y"] for x in xs])
    if n <= d or np.linalg.matrix_rank(sxx) < d:
        raise ValueError("the design matrix is rank deficient")
    slopes = np.linalg.solve(sxx, sxy)
    intercept = means[y] - float(np.dot(slopes, [means[x] for x in xs]))
    syy = sums["yy"]
    r2 = float(np.dot(slopes, sxy) / syy) if syy > 0 else float("nan")
    return [intercept, *map(float, slopes)], n, r2


NUMERIC_FEATURES = ["price_value", "midpoint", "min_players", "max_players", "year_published",
                    "num_user_ratings", "rank"]


def rating_predictor(train: DataFrame, label: str = "label") -> Pipeline:
    """A gradient-boosted tree pipeline over numeric attributes and the mechanic set."""
    mech = CountVectorizer(inputCol="items", outputCol="_mech", binary=True, minDF=2.0)
    assembler = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "_mech"], outputCol="_features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="_features", labelCol=label, predictionCol="predicted", maxIter=30, maxDepth=4,
                       stepSize=0.15, seed=11)
    return Pipeline(stages=[mech, assembler, gbt])
