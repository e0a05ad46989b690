"""Ranked search of texts by their words, with the index divided by term.

One scan counts the terms that the searched items use.  The terms are then
dealt to a few owners, rarest first, and bundles of items travel from one owner
to the next.  A bundle carries the documents found so far with their scores,
for one shelf of documents at a time; each owner adds what its terms
contribute.  Scores are integers, so sums don't depend on their order.

Between owners, documents that can no longer reach the best of their shelf
are left behind: the terms still to come bound what a document may gain.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.llm.text_bytes import LOWER, owner, pieces, tokens
from meeplelens.operators.ranking import top_k_per_group
from meeplelens.session import fresh_dir

TOP = 50
OWNERS = 4
LENGTH_PERCENT = 50  # how much of a document's relative length counts
UNIT = 1_000_000_000
BUNDLE_BYTES = 1 << 22
SLICE_BYTES = 1 << 25
SHELF_DOCS, SHELF_TERMS = 1 << 13, 1 << 24

_TERM = np.zeros(256, bool)  # digits, letters and everything outside ASCII
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_COUNTS = "slice long, term int, n long, total long, docs binary, uses binary, ids array<long>"
_BUNDLE = ("shelf long, slices array<long>, firsts array<long>, ids array<long>, lengths binary, "
           "open binary, ends binary, docs binary, scores binary")


def text_terms(column: pa.Array) -> list[np.ndarray]:
    """The distinct terms of each text, as hashes."""
    found = []
    for _, data, bounds in pieces([pa.RecordBatch.from_arrays([column], ["text"])]):
        hashes, starts, _ = tokens(data, bounds, _TERM, LOWER)
        found += [np.unique(part) for part in np.split(hashes, np.searchsorted(starts, bounds[1:-1]))]
    return found


def _bundles(items: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Items with their terms, so many at a time as ``BUNDLE_BYTES`` of text hold, or one with a longer text."""
    bundle, size = [], 0
    for row in items.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        if bundle and size + len(row["text"]) > BUNDLE_BYTES:
            yield bundle
            bundle, size = [], 0
        bundle.append((row["item_id"], text_terms(pa.array([row["text"]]))[0]))
        size += len(row["text"])
    if bundle:
        yield bundle


def _count(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Uses of the terms of ``vocabulary``: a row for each term and slice of the documents.

    Documents are numbered within their slice.  A row with term -1 has the ids
    of a slice and the number of terms in each of its documents.
    """

    def pack(key: int, parts: list) -> pa.RecordBatch:
        ids, lengths, terms, places, uses = zip(*parts, strict=True)
        lengths, offsets = np.concatenate(lengths), np.cumsum([0, *map(len, ids)])
        places = np.concatenate([p + o for p, o in zip(places, offsets, strict=False)])
        terms, uses = np.concatenate(terms), np.concatenate(uses)
        order = np.argsort(terms, kind="stable")
        used, first = np.unique(terms[order], return_index=True)
        by_term = [[x.astype(np.int32).tobytes() for x in np.split(column[order], first[1:])][:len(used)]
                   for column in (places, uses)]
        n = np.diff(np.append(first, len(terms)))
        empty = [None] * len(used)
        return pa.RecordBatch.from_arrays(
            [pa.array([key] * (len(used) + 1)), pa.array([-1, *used.tolist()], pa.int32()),
             pa.array([int((lengths > 0).sum()), *n.tolist()]), pa.array([int(lengths.sum()), *empty], pa.int64()),
             pa.array([b"", *by_term[0]], pa.binary()), pa.array([lengths.astype(np.int64).tobytes(), *by_term[1]], pa.binary()),
             pa.array([[i for part in ids for i in part.to_pylist()], *empty], pa.list_(pa.int64()))],
            ["slice", "term", "n", "total", "docs", "uses", "ids"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch, data, bounds in pieces(batches):
            hashes, starts, _ = tokens(data, bounds, _TERM, LOWER)
            texts = owner(starts, bounds)
            term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[term] == hashes
            pairs, uses = np.unique(term[known] * batch.num_rows + texts[known], return_counts=True)
            parts.append((batch.column(0), np.bincount(texts, minlength=batch.num_rows),
                          pairs // batch.num_rows, pairs % batch.num_rows, uses))
            size += len(data)
            if size >= SLICE_BYTES:
                yield pack(key, parts)
                key, parts, size = key + 1, [], 0
        if parts:
            yield pack(key, parts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, _COUNTS)


def _array(column: pa.ChunkedArray, kind: type, row: int = 0) -> np.ndarray:
    return np.frombuffer(column[row].as_buffer(), kind)


def _begin(n_docs: int, n_terms: int, n_items: int):
    """Set up the bundle of one shelf: its documents, and no scores yet."""

    def begin(shelf: pa.Table) -> pa.Table:
        shelf = shelf.sort_by("slice")
        ids = shelf.column("ids").combine_chunks()
        sizes = ids.value_lengths().to_numpy()
        lengths = np.frombuffer(b"".join(x.as_buffer() for x in shelf.column("uses")), np.int64)
        lengths = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_docs // max(1, n_terms)
        return pa.table({
            "shelf": shelf.column("shelf")[:1], "slices": [shelf.column("slice").to_pylist()],
            "firsts": [(np.cumsum(sizes) - sizes).astype(np.int64)], "ids": pa.ListArray.from_arrays([0, sizes.sum()], ids.flatten()),
            "lengths": [lengths.tobytes()], "open": [np.ones(n_items, bool).tobytes()],
            "ends": [np.zeros(n_items, np.int64).tobytes()], "docs": [b""], "scores": [b""]})

    return begin


def _visit(items: list[list[int]], weights: np.ndarray, later: np.ndarray, top: int):
    """Add what one owner's terms contribute; ``later`` bounds what each item's terms of later owners may add."""

    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        lengths = _array(bundle.column("lengths"), np.int64)
        firsts = dict(zip(bundle.column("slices")[0].as_py(), bundle.column("firsts")[0].as_py(), strict=True))
        gains: dict[int, list] = {}
        for k, (slice_, term) in enumerate(zip(postings.column("slice").to_pylist(), postings.column("term").to_pylist(), strict=True)):
            docs, uses = (_array(postings.column(c), np.int32, k).astype(np.int64) for c in ("docs", "uses"))
            docs += firsts[slice_]
            gains.setdefault(term, []).append((docs, weights[term] * (UNIT * uses // (1000 * uses + 20 * lengths[docs]))))
        is_open = _array(bundle.column("open"), bool).copy()
        bounds = np.append(0, _array(bundle.column("ends"), np.int64))
        old_docs, old_scores = _array(bundle.column("docs"), np.int32), _array(bundle.column("scores"), np.int64)
        all_docs, all_scores = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for i, terms in enumerate(items):
            docs = old_docs[bounds[i]:bounds[i + 1]]
            score = np.zeros(len(lengths), np.int64)
            score[docs] = old_scores[bounds[i]:bounds[i + 1]]
            for term in terms:
                for places, gain in gains.get(term, ()):
                    score[places] += gain
            if is_open[i]:
                docs = np.flatnonzero(score).astype(np.int32)
            score = score[docs]
            least = np.partition(score, -top)[-top] if len(docs) >= top else 0
            is_open[i] &= later[i] >= least
            good = score + later[i] >= least
            all_docs.append(docs[good]), all_scores.append(score[good])
        new = {"open": is_open, "ends": np.cumsum([len(x) for x in all_docs[1:]]).astype(np.int64),
               "docs": np.concatenate(all_docs), "scores": np.concatenate(all_scores)}
        return pa.table({c: pa.array([new[c].tobytes()], pa.binary()) if c in new else bundle.column(c)
                         for c in bundle.column_names})

    return visit


def _best(item_ids: list[int | None], bundle_number: int, top: int):
    """The best documents of each shelf for each item."""

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            ids = row.column("ids")[0].values
            order = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
            docs, scores = _array(row.column("docs"), np.int32), _array(row.column("scores"), np.int64)
            ends = _array(row.column("ends"), np.int64)
            chosen = [a + np.lexsort((order[docs[a:b]], -scores[a:b]))[:top] for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)]
            item = np.repeat(np.arange(len(ends)), [len(c) for c in chosen])
            chosen = np.concatenate([np.zeros(0, np.int64), *chosen])
            yield pa.RecordBatch.from_arrays(
                [pa.array((bundle_number << 32) + item), pa.array([item_ids[i] for i in item.tolist()], pa.int64()),
                 ids.take(pa.array(docs[chosen])), pa.array(scores[chosen])], ["item", "item_id", "doc_id", "score"])

    return best


def _search_bundle(docs: DataFrame, bundle: list[tuple[int | None, np.ndarray]], number: int, top: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary, index = np.unique(np.concatenate([terms for _, terms in bundle]), return_inverse=True)
    items = np.split(index, np.cumsum([len(terms) for _, terms in bundle])[:-1])
    folder = fresh_dir(spark, "term_postings")
    _count(docs, vocabulary).write.option("compression", "zstd").parquet(folder)
    counted = spark.read.parquet(folder)
    found = {r["term"]: r for r in counted.groupBy("term").agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                                               F.sum(F.size("ids")).alias("rows")).collect()}
    n_docs, n_terms, n_rows = (found[-1][c] for c in ("n", "total", "rows")) if -1 in found else (0, 0, 0)
    df = np.array([found[t]["n"] if t in found else 0 for t in range(len(vocabulary))], np.int64)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)

    order = np.argsort(df, kind="stable")
    owners = np.zeros(len(df), np.int64)
    owners[order] = np.minimum(np.cumsum(df[order]) * OWNERS // max(1, df.sum()), OWNERS - 1)
    owned = spark.createDataFrame([(t, int(o)) for t, o in enumerate(owners)], "term int, owner int")
    # A slice's number is its scan task, then its place there: counted on from one to the next, they fill shelves evenly.
    shelves = max(1, -(-n_rows // SHELF_DOCS), -(-n_terms // SHELF_TERMS))
    counted = counted.withColumn("shelf", (F.shiftright("slice", 32) + F.col("slice").bitwiseAND((1 << 32) - 1)) % shelves)
    travelling = counted.where("term = -1").select("shelf", "slice", "uses", "ids").groupBy("shelf").applyInArrow(
        _begin(n_docs, n_terms, len(items)), _BUNDLE)
    postings = counted.select("shelf", "slice", "term", "docs", "uses").join(F.broadcast(owned), "term")
    for o in range(OWNERS):
        mine = postings.where(F.col("owner") == o).drop("owner")
        later = np.array([1_000_000 * weights[t[owners[t] > o]].sum() for t in items], np.int64)
        travelling = travelling.groupBy("shelf").cogroup(mine.groupBy("shelf")).applyInArrow(
            _visit([t[owners[t] == o].tolist() for t in items], weights, later, top), _BUNDLE)
    return travelling.mapInArrow(_best([i for i, _ in bundle], number, top),
                                 "item long, item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best of ``docs(doc_id, text)`` for each row of ``items(item_id, text)``.

    Columns: item_id, rank (from 1, highest score first, equal ones by
    doc_id), doc_id, score.  A term is a stretch of letters, digits and signs
    outside ASCII, A-Z lower-cased; an item's terms count once each.  Only
    scores above 0 are listed, so null and empty texts find nothing and are
    never found.  Repeated rows are searched and found each time.
    """
    found = [_search_bundle(docs, bundle, k, top) for k, bundle in enumerate(_bundles(items))]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    ranked = top_k_per_group(reduce(DataFrame.unionByName, found).where("score > 0"), ["item", "item_id"],
                             [F.desc("score"), F.asc_nulls_last("doc_id")], top, ["doc_id"], place="rank")
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def documents_like_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
