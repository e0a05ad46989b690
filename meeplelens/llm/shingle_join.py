"""Near-copies among texts: a similarity join on sets of word shingles.

Two texts whose sets have a Jaccard coefficient of at least ``t`` must share
several of the first shingles of each set in any common order.  Ordering by
how often shingles occur puts passages that many texts share last, so few
texts meet by chance.  Texts that meet often enough have their sets intersected.

Texts with equal sets act as one.  Where few texts share a shingle, all of them
meet.  Larger crowds are first compared with some of their members, and later
only with those that aren't connected yet, so the work doesn't grow with the
square of a group of near-copies.  Once few pairs are left, all of them meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.llm.count_tables import add_up, blocks
from meeplelens.llm.text_bytes import mix, pieces, words
from meeplelens.operators.graph import connected_components
from meeplelens.session import checkpoint_root, free_shuffles, fresh_dir

WORDS = 4
PERCENT = 85
COUNT_BITS = 20
MOST_SHARED = 4
FEW = 16
HUBS = 8
STAR_PASSES = 6
PAIRS_PER_ROW = 4
BROADCAST_IDS = 500_000

_MET = ["shingle", "a", "na", "b", "nb"]
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each, and how many each text has.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    hashes, texts, _ = words(data, bounds)
    n_words = np.bincount(texts, minlength=len(bounds) - 1)
    first = np.cumsum(n_words) - n_words
    place = np.arange(len(hashes)) - first[texts]
    keep = (place == 0) | (place <= (n_words - size)[texts])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    shingles = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        shingles += np.where(place + k < n_words[texts], padded[k:k + len(hashes)], 0) * _FACTORS[k]
    shingles, texts = mix(shingles[keep]), texts[keep]
    order = np.lexsort((shingles, texts))
    shingles, texts = shingles[order], texts[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (texts[1:] != texts[:-1])
    return shingles[new], np.bincount(texts[new], minlength=len(bounds) - 1)


def _set_ids(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each text's whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles * _FACTORS[0]))])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _measured(docs: DataFrame, size: int) -> DataFrame:
    """One look at all texts, stored: rows with each text's set_id (equal for equal sets) and n_shingles, and rows with
    blocks of a table that counts all shingles by their first bits."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNT_BITS, np.int64)
        for batch, data, bounds in pieces(batches):
            shingles, sizes = shingle_sets(data, bounds, size)
            table += np.bincount((shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(table))
            n = len(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_set_ids(shingles, sizes)), pa.array(sizes),
                                              pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], names)
        block, counts = blocks(table)
        none = pa.nulls(len(block), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, block, counts], names)

    names = ["doc_id", "set_id", "n_shingles", "block", "counts"]
    return _stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, set_id long, n_shingles long, block long, counts binary"), "shingle_sets")


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read from a new folder.

    Unlike a checkpoint, which keeps the estimated size of the plan it cuts off,
    files have a known size.  Estimates multiply in joins, so in a loop they
    would soon have millions of digits and fill the memory of Spark's driver.
    """
    folder = fresh_dir(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _first_shingles(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """The rarest shingles of each set: shingle, set_id, n.

    Any two sets that link share as many of them as ``_must_share`` tells.
    """
    common = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << 32) - 1).astype(np.uint32))

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in pieces(batches):
            shingles, sizes = shingle_sets(data, bounds, size)
            texts = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((common.value[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], texts))
            place = np.arange(len(shingles)) - (np.cumsum(sizes) - sizes)[texts]
            must_share = np.maximum(1, np.minimum(MOST_SHARED, np.minimum(sizes // 16, percent * sizes // 100)))
            needed = sizes - (percent * sizes + 99) // 100 + must_share
            keep = place < needed[texts]
            owners = texts[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[order][keep].view(np.int64)), pa.array(_set_ids(shingles, sizes)[owners]),
                 pa.array(sizes[owners])], ["shingle", "set_id", "n"]
            )

    return docs.select("text").mapInArrow(pick, "shingle long, set_id long, n long")


def _must_share(n: Column, percent: int) -> Column:
    """How many of their rarest shingles two linked sets share at least, the smaller one having ``n`` shingles."""
    return F.greatest(F.lit(1), F.least(F.lit(MOST_SHARED), F.floor(n / 16), F.floor(percent * n / 100)))


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle and set: all pairs of sets with the same shingle if these are few, else the rows.

    Pairs have no shingle, rows of a crowd no ``b``.  Repeated rows count once.
    """
    held, sent = np.zeros((3, 0), np.int64), 0
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], 1)
        if rows.shape[1] == 0:
            continue
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(0)
        rows = rows[:, new]
        starts = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
        sizes = np.diff(np.append(starts, rows.shape[1]))
        crowd = sizes > FEW
        crowd[0] |= sent > 0
        whole = ~crowd
        whole[-1] &= batch is None
        left, right = [], []
        for k in range(2, FEW + 1):
            places = starts[whole & (sizes == k)][:, None] + np.arange(k)
            i, j = np.triu_indices(k, 1)
            left.append(places[:, i].ravel())
            right.append(places[:, j].ravel())
        (_, a, na), (_, b, nb) = rows[:, np.concatenate(left)], rows[:, np.concatenate(right)]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), *map(pa.array, (a, na, b, nb))], _MET)
        crowded = np.repeat(crowd, sizes)
        crowded[:sent] = False
        shingle, a, na = rows[:, crowded]
        none = pa.nulls(len(a), pa.int64())
        yield pa.RecordBatch.from_arrays([*map(pa.array, (shingle, a, na)), none, none], _MET)
        # The last shingle may go on in the next batch; of a crowd, one row is enough to know it by.
        sent = int(crowd[-1])
        held = rows[:, -1:] if sent else rows[:, starts[-1]:]


def _listed(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in the only column of ``ids``; long rows stay where they are if the list is short."""
    ids = ids.toDF("listed").distinct().checkpoint()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, F.col(key) == F.col("listed"), "left_semi")


def _exact_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """set_id and sorted shingles of the documents listed in ``ids``."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in pieces(batches):
            shingles, sizes = shingle_sets(data, bounds, size)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_set_ids(shingles, sizes)), pa.ListArray.from_arrays(ends, shingles.view(np.int64))],
                ["set_id", "shingles"])

    return _listed(docs.select("doc_id", "text"), "doc_id", ids).select("text").mapInArrow(
        measure, "set_id long, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the stored ``pairs(a, b)`` whose sets are similar enough; long sets stay where they are if pairs are few."""
    if pairs.count() <= BROADCAST_IDS:
        pairs = F.broadcast(pairs)
    for side in "ba":
        pairs = sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}")).join(pairs, side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _similar_size(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _pairs(left: DataFrame, right: DataFrame, keep: Column, percent: int) -> DataFrame:
    """How many times sets of similar size that aren't connected yet meet in a tile where ``keep`` accepts them."""
    met = left.alias("l").join(right.alias("r"), ["shingle", "tile"]).where(
        keep & (F.col("l.label") != F.col("r.label")) & _similar_size("l.n", "r.n", percent))
    return met.groupBy(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b")).agg(
        F.min(F.least("l.n", "r.n")).alias("n"), F.count(F.lit(1)).alias("times"))


def _unconnected(pairs: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Those of ``pairs(a, b)`` that ``groups(set_id, component)`` doesn't connect."""
    if groups is None:
        return pairs
    for side in "ab":
        pairs = pairs.join(groups.select(F.col("set_id").alias(side), F.col("component").alias(f"label_{side}")), side, "left")
    return pairs.where(F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select("a", "b")


def near_copies(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` by chains of similar texts.

    Two texts link when at least ``percent`` of all shingles of ``size`` words
    in either are in both.  Columns: doc_id, n_shingles, component_id, the
    smallest doc_id that links lead to, itself included.  Null and empty texts
    link with nothing.  Repeated rows are reported each time; a row without an
    id gets the component of texts with the same set, if any.
    """
    checkpoint_root(docs.sparkSession)
    measured = _measured(docs, size)
    sets = measured.where("block IS NULL").select("doc_id", "set_id", "n_shingles")
    counts = add_up(measured.where("block IS NOT NULL"), 1 << COUNT_BITS)
    reps = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("rep"))
    rows = _first_shingles(docs, counts, size, percent).repartition("shingle").sortWithinPartitions("shingle", "set_id")
    met = _stored(rows.mapInArrow(_meet, "shingle long, a long, na long, b long, nb long"), "shared_shingles")
    del rows
    free_shuffles(docs.sparkSession)

    often = F.col("times") >= _must_share(F.col("n"), percent)
    few = met.where(F.col("shingle").isNull() & _similar_size("na", "nb", percent)).groupBy("a", "b").agg(
        F.min(F.least("na", "nb")).alias("n"), F.count(F.lit(1)).alias("times")).checkpoint()
    crowds = met.where("shingle IS NOT NULL").select("shingle", F.col("a").alias("set_id"), F.col("na").alias("n"))
    likely = few.where(often)
    needed = crowds.select("set_id").union(likely.select("a")).union(likely.select("b"))
    exact = _stored(_exact_sets(docs, _listed(reps, "set_id", needed).select("rep"), size), "likely_sets")

    # Linked sizes are at most one band apart: a set waits in its own band's tile and visits the next.
    band = F.floor(F.log(F.col("n")) / math.log(100 / percent)).cast("long")
    tiles = crowds.select("shingle", "set_id", "n", F.col("set_id").alias("label"), F.explode(F.array(
        F.struct(band.alias("tile"), F.lit(True).alias("home")), F.struct((band + 1).alias("tile"), F.lit(False).alias("home"))
    )).alias("t")).select("shingle", "set_id", "n", "label", "t.*")
    groups = allowed = None
    stuck = False
    for turn in range(STAR_PASSES + 1):
        if groups is not None:
            tiles = tiles.drop("label", "main").join(groups, "set_id", "left").withColumn(
                "label", F.coalesce("component", "set_id")).drop("component")
        labels = tiles.groupBy("shingle", "tile", "label").agg(F.count(F.lit(1)).alias("rows"), F.max("home").alias("home"))
        mixed = labels.groupBy("shingle", "tile").agg(
            F.max_by("label", F.struct("rows", "label")).alias("main"), F.max("rows").alias("most"), F.sum("rows").alias("rows"),
            F.max("home").alias("lived_in")).where("most < rows AND lived_in").checkpoint()
        tiles = _stored(tiles.join(mixed.select("shingle", "tile", "main"), ["shingle", "tile"]), "crowded_tiles")
        n_pairs, n_rows = mixed.agg(F.coalesce(F.sum(F.expr("(rows - most) * rows")), F.lit(0)),
                                    F.coalesce(F.sum("rows"), F.lit(0))).first()
        allowed = PAIRS_PER_ROW * n_rows if allowed is None else allowed
        last = stuck or turn == STAR_PASSES or n_pairs <= allowed
        if last:
            # Of two sets that aren't connected, one at least is outside the tile's largest component.
            once = (F.col("r.label") == F.col("r.main")) | (F.col("l.set_id") < F.col("r.set_id"))
            pairs = _pairs(tiles.where("label != main"), tiles, once & (F.col("l.home") | F.col("r.home")), percent)
            pairs = pairs.unionByName(few).groupBy("a", "b").agg(F.min("n").alias("n"), F.sum("times").alias("times"))
        else:
            by_chance = F.struct(F.xxhash64("set_id", F.lit(turn)).alias("order"), "set_id", "n", "label")
            hubs = tiles.where("home").groupBy("shingle", "tile", F.pmod(F.xxhash64("set_id"), F.lit(HUBS))).agg(
                F.min(by_chance).alias("hub")).select("shingle", "tile", "hub.set_id", "hub.n", "hub.label")
            pairs = _pairs(hubs, tiles, F.lit(True), percent)
        pairs = _unconnected(pairs.where(often).select("a", "b"), groups).checkpoint()
        new = _linked(pairs, exact, percent).checkpoint()
        stuck = new.isEmpty()
        if groups is None or not stuck:
            links = new if groups is None else new.union(groups.select("set_id", "component"))
            ends = links.select(F.col("a").alias("node")).union(links.select("b"))
            groups = _stored(connected_components(ends, links).withColumnRenamed("node", "set_id"), "linked_sets")
        free_shuffles(docs.sparkSession)
        if last:
            break
    grouped = reps.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = grouped.groupBy("component").agg(F.min("rep").alias("component_id"))
    firsts = grouped.select("set_id", "component").join(lowest, "component").select("set_id", "component_id")
    return sets.join(firsts, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
