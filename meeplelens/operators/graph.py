"""Iterative graph algorithms over small node and edge DataFrames.

Each iteration is a join and an aggregation; the state of every iteration is
checkpointed to cut the lineage, so the plan does not grow with the number
of iterations and a lost executor only recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meeplelens.operators.stats import attach_row
from meeplelens.session import checkpoint_root


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 200, check_every: int = 5) -> DataFrame:
    """Weighted PageRank of undirected edges ``(a, b, w)`` over ``nodes(node)``.

    A node spreads its score over its edges in proportion to weight; nodes
    without edges spread theirs evenly over all nodes.  Starts from the
    weighted-degree distribution (the undamped answer for an undirected
    graph) and iterates until the largest change is below ``tol``.
    Columns: node, score, degree.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    directed = _both_directions(edges)
    out_w = directed.groupBy("src").agg(F.sum("w").alias("total_w"), F.count(F.lit(1)).alias("degree"))
    trans = directed.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p")).checkpoint()
    base = nodes.select("node").distinct().join(out_w.withColumnRenamed("src", "node"), "node", "left")
    base = base.select(
        "node", F.coalesce("degree", F.lit(0)).alias("degree"), F.coalesce("total_w", F.lit(0.0)).alias("total_w")
    ).checkpoint()
    m = base.agg(F.count(F.lit(1)).alias("M"), F.sum("total_w").alias("all_w"))
    start = (1 - damping) / F.col("M") + damping * F.when(
        F.col("all_w") > 0, F.col("total_w") / F.col("all_w")
    ).otherwise(F.lit(1.0) / F.col("M"))
    score = attach_row(base, m).select("node", "degree", "M", start.alias("score")).checkpoint()
    for i in range(max_iter):
        flow = score.join(trans, score["node"] == trans["src"]).groupBy("dst").agg(
            F.sum(F.col("score") * F.col("p")).alias("inflow")
        )
        dangling = score.where(F.col("degree") == 0).agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("dmass"))
        nxt = attach_row(score.join(flow, score["node"] == flow["dst"], "left"), dangling).select(
            "node", "degree", "M", F.col("score").alias("old"),
            (
                (1 - damping) / F.col("M")
                + damping * (F.coalesce("inflow", F.lit(0.0)) + F.col("dmass") / F.col("M"))
            ).alias("score"),
        ).checkpoint()
        done = (i + 1) % check_every == 0 and nxt.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0] < tol
        score = nxt.drop("old")
        if done:
            break
    else:
        raise RuntimeError(f"scores still change by more than {tol} after {max_iter} iterations")
    return score.select("node", "score", F.col("degree").cast("long").alias("degree"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node of ``nodes(node)`` with the smallest node that ``edges(a, b)`` connect it to.

    Links are contracted into stars: in turn, every node's larger and smaller
    neighbours are linked to the smallest one it knows.  Distances shrink in
    each pass, so a few passes settle long chains too; it ends when a pass
    changes no link.  Columns: node, component.
    """
    checkpoint_root(nodes.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        larger = larger.checkpoint()
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        links = larger.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            low.withColumnRenamed("low", "v")
        ).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return nodes.select("node").distinct().join(links, F.col("node") == F.col("u"), "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
