"""Near-copies among embeddings, by sorting along random projections.

Each pass gives every vector a string of bits, the signs of its products with
random directions, and sorts all vectors by it.  Similar vectors agree in most
bits, so in some of the passes they stand close together.  Every vector is
compared with its neighbours in the order, exactly and in double precision;
groups come from the links of all passes.

Equal vectors act as one, with a weight.  A pair that meets in several passes
counts in the first: each vector carries its place in all of them, so pairs
needn't be written out to be told apart.  In groups too large for one block
some pairs never meet, so their links are counted anew over all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meeplelens.operators.graph import connected_components
from meeplelens.session import checkpoint_root

LEAST_COSINE = 0.9
MIN_PASSES = 16
MISSED = 0.001
BLOCK = 512
TILE = 2048
BITS = 62


def _matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as a matrix of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def _usable(column: str) -> F.Column:
    """Whether a vector has a direction: it and its components are present, finite and not all zero."""
    good = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(column, lambda x: x != 0), F.lit(False))


def passes_needed(n: int, least: float = LEAST_COSINE, block: int = BLOCK) -> int:
    """Passes after which a lone pair of cosine ``least`` among ``n`` vectors has met but for a share of ``MISSED``.

    It meets in a pass if it agrees in so many bits that two blocks hold all vectors that share them.
    """
    agree = 1 - math.acos(min(1.0, max(-1.0, least))) / math.pi
    if n <= 2 * block or agree in (0, 1):
        return MIN_PASSES
    return max(MIN_PASSES, math.ceil(math.log(MISSED) / math.log1p(-((n / (2 * block)) ** math.log2(agree)))))


def _places(vectors: DataFrame, passes: int, block: int) -> DataFrame:
    """rep and blocks: for each pass, the number of the block of ``block`` neighbours that holds the vector."""

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(BITS, dtype=np.int64)
        for batch in batches:
            # Vectors of different length are never similar; each length is projected by itself.
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rows = _matrix(part.column(1))
                rows /= np.abs(rows).max(1, keepdims=True)
                for turn in range(passes):
                    directions = np.random.default_rng([turn, size]).standard_normal((size, BITS))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(np.full(len(rows), turn)), pa.array((rows @ directions > 0) @ weights)],
                        ["rep", "turn", "bits"])

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(passes, np.int64)
        for batch in batches:
            turn = batch.column(1).to_numpy()
            place = np.zeros(len(turn), np.int64)
            for t in np.unique(turn):
                own = turn == t
                place[own] = seen[t] + np.arange(own.sum())
                seen[t] += own.sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.full(len(turn), task)), pa.array(place)],
                ["rep", "turn", "task", "place"])

    keyed = vectors.select("rep", "embedding").mapInArrow(project, "rep long, turn long, bits long")
    # Vectors with equal bits stand in another order in each pass, so that other ones meet.
    order = ["turn", "bits", F.xxhash64("turn", "rep")]
    laid = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        number, "rep long, turn long, task long, place long").checkpoint()
    before = Window.partitionBy("turn").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = laid.groupBy("turn", "task").count().select(
        "turn", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return laid.join(starts, ["turn", "task"]).groupBy("rep").agg(F.array_sort(F.collect_list(
        F.struct("turn", F.floor((F.col("start") + F.col("place")) / block).alias("block")))).alias("b")
    ).select("rep", F.col("b.block").alias("blocks"))


def _compare(least: float):
    """Links within one block and between it and its predecessor, as sums and lowest ids for each vector."""

    def compare(table: pa.Table) -> pa.Table:
        turn = table.column("turn")[0].as_py()
        rep, weight, home = (table.column(c).to_numpy() for c in ("rep", "weight", "home"))
        blocks = _matrix(table.column("blocks")).astype(np.int64)
        sizes = np.array([len(x) for x in table.column("embedding")])
        links, low = np.zeros(len(rep), np.int64), rep.copy()
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            rows = _matrix(table.column("embedding").take(pa.array(own)))
            rows /= np.abs(rows).max(1, keepdims=True)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            near = rows @ rows.T >= least
            np.fill_diagonal(near, False)
            near &= home[own][:, None] | home[own][None, :]
            new = near.copy()
            for t in range(turn):
                b = blocks[own, t]
                new &= np.abs(b[:, None] - b[None, :]) > 1
            links[own] = new @ weight[own]
            label = rep[own]
            while near.any():
                lower = np.minimum(label, np.where(near, label[None, :], np.iinfo(np.int64).max).min(1))
                if (lower == label).all():
                    break
                label = lower
            low[own] = label
        found = (links > 0) | (low != rep)
        return pa.table({"rep": rep[found], "links": links[found], "low": low[found]})

    return compare


def _count_links(least: float):
    """Links between two tiles of a group, or within one, as sums for each vector."""

    def count(table: pa.Table) -> pa.Table:
        rep, weight, tile, low, high = (table.column(c).to_numpy() for c in ("rep", "weight", "tile", "low", "high"))
        rows = _matrix(table.column("embedding"))
        rows /= np.abs(rows).max(1, keepdims=True)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        a, b = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        near = rows[a] @ rows[b].T >= least
        links = np.zeros(len(rep), np.int64)
        if low[0] == high[0]:
            np.fill_diagonal(near, False)
        else:
            links[b] = weight[a] @ near
        links[a] = near @ weight[b]
        return pa.table({"rep": rep, "links": links})

    return count


def _links_in_large_groups(distinct: DataFrame, groups: DataFrame, least: float, block: int) -> DataFrame:
    """node and all_links of the vectors in groups of more than ``block``, from all pairs of a group, tile by tile."""
    # There are few large groups, at most one for every ``block`` vectors.
    large = F.broadcast(groups.groupBy("component").count().where(F.col("count") > block).select(
        "component", F.ceil(F.col("count") / TILE).alias("tiles")))
    members = distinct.join(groups.join(large, "component"), F.col("rep") == F.col("node")).select(
        "component", "rep", "weight", "embedding", "tiles", F.pmod(F.xxhash64("rep"), "tiles").alias("tile"))
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        "component", "rep", "weight", "embedding", "tile",
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    return pairs.groupBy("component", "low", "high").applyInArrow(_count_links(least), "rep long, links long").groupBy(
        F.col("rep").alias("node")).agg(F.sum("links").alias("all_links"))


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, passes: int | None = None, block: int = BLOCK) -> DataFrame:
    """Link the rows of ``vectors(vec_id, embedding)`` whose cosine is at least ``least``.

    Columns: vec_id, n_links, component_id (smallest vec_id that links lead
    to, itself included) and kept (it is the smallest).  Vectors that are
    null, zero or hold null or infinite components link with nothing.  Links
    between equal vectors are all found, and so are those within groups of
    more than ``block`` different vectors; of the others, those that stand
    within a block of each other in some pass.  Without ``passes``, their
    number follows that of the vectors.
    """
    checkpoint_root(vectors.sparkSession)
    keys = [F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2")]
    rows = vectors.select("vec_id", *keys, _usable("embedding").alias("usable"))
    distinct = vectors.where(_usable("embedding")).select("vec_id", *keys, "embedding").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("weight"), F.first("embedding").alias("embedding")
    ).where("rep IS NOT NULL").checkpoint()
    if passes is None:
        passes = passes_needed(distinct.count(), least, block)
    placed = distinct.join(_places(distinct, passes, block), "rep").select(
        "rep", "weight", "embedding", "blocks", F.posexplode("blocks").alias("turn", "block"))
    tiles = placed.select("rep", "weight", "embedding", "blocks", F.col("turn").cast("long").alias("turn"), F.explode(F.array(
        F.struct(F.col("block").alias("tile"), F.lit(True).alias("home")),
        F.struct((F.col("block") + 1).alias("tile"), F.lit(False).alias("home")))).alias("t")
    ).select("rep", "weight", "embedding", "blocks", "turn", "t.*")
    found = tiles.groupBy("turn", "tile").applyInArrow(_compare(least), "rep long, links long, low long").checkpoint()
    groups = connected_components(distinct.select(F.col("rep").alias("node")),
                                  found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    counts = found.groupBy(F.col("rep").alias("node")).agg(F.sum("links").alias("links"))
    whole = _links_in_large_groups(distinct, groups, least, block)
    known = distinct.join(groups.join(counts, "node", "left").join(whole, "node", "left"), F.col("rep") == F.col("node")).select(
        "k1", "k2", "component", (F.coalesce("all_links", "links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.lit(True).alias("usable"))
    joined = rows.join(known, ["k1", "k2", "usable"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-copies among all embeddings."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
