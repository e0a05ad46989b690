"""Cross-entropy difference: which texts read like a target collection.

Two bigram models, one of the target texts and one of all texts, count every
word and every pair of neighbouring words by its full hash.  A text's score is
the mean over its words of how much worse the target model predicts them than
the background model does.

Neither the driver nor any task holds a whole model.  Texts are packed into
blocks; a block names each of its words and pairs once, however often it
occurs.  The names are dealt out by hash and added up, and each block gets
back the counts of what it named.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.llm.text_bytes import mix, pieces, words
from meeplelens.session import checkpoint_root, free_shuffles, fresh_dir

SMOOTHING = 20.0
BLOCK_BYTES = 1 << 23
MIN_SLICES, SLICE_BYTES = 1024, 1 << 23
BROADCAST_IDS = 2_000_000

_ONE = np.uint64(1)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: its number, its bytes of text and its compressed rows."""
    task, options = TaskContext.get().partitionId(), pa.ipc.IpcWriteOptions(compression="zstd")
    for nth, (batch, data, _) in enumerate(pieces(batches, limit=BLOCK_BYTES)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write_batch(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array([(task << 32) + nth]), pa.array([len(data)]), pa.array([sink.getvalue().to_pybytes()])],
            ["block", "size", "docs"])


def _read(packed: pa.Scalar) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's rows, and for every word its key, its pair's key, its text and whether it is the text's first.

    Keys of words are even and those of pairs odd.  The first word of a text
    follows a mark that no word has.
    """
    rows = pa.ipc.open_stream(packed.as_buffer()).read_all()
    parts, done = [], 0
    for batch, data, bounds in pieces(rows.to_batches()):
        hashes, texts, _ = words(data, bounds)
        first = np.ones(len(texts), bool)
        first[1:] = texts[1:] != texts[:-1]
        before = np.zeros_like(hashes)
        before[1:] = np.where(first[1:], 0, hashes[:-1])
        pair = mix(before * np.uint64(0x2545F4914F6CDD1D) + hashes)
        parts.append((hashes & ~_ONE, pair | _ONE, texts + done, first))
        done += batch.num_rows
    return rows, *map(np.concatenate, zip(*parts, strict=True))


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Stretches of an array as binary values: the lowest byte of all values, then the next one, and so on.

    Numbers are small, so most of the higher bytes are zeros, which compress to little.
    """
    rows = values.view(np.uint8).reshape(-1, values.itemsize)
    return pa.array([rows[start:end].T.tobytes() for start, end in pairwise(bounds.tolist())], pa.binary())


def _each(column: pa.ChunkedArray, kind: type) -> Iterator[np.ndarray]:
    """The stretch of numbers in each binary value."""
    for x in column:
        yield np.frombuffer(x.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _values(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All numbers of a column of binary values, one after another."""
    return np.concatenate([np.zeros(0, kind), *_each(column, kind)])


def _steps(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Ascending keys as distances from the one before, but the first of each stretch as it is."""
    steps = np.diff(keys, prepend=keys[:1])
    steps[bounds[:-1]] = keys[bounds[:-1]]
    return steps


def _name(slices: int):
    """The distinct keys of each block in order, cut into ``slices`` ranges, with their uses in target and all texts."""
    width = (1 << 64) // slices + 1
    edges = np.array([k * width for k in range(1, slices)], np.uint64)

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column(0), batch.column(1), strict=True):
                rows, word, pair, texts, _ = _read(packed)
                target = np.tile(rows.column("target").to_numpy()[texts], 2)
                keys, index = np.unique(np.concatenate([word, pair]), return_inverse=True)
                uses = np.stack([np.bincount(index[target], minlength=len(keys)), np.bincount(index, minlength=len(keys))], 1)
                bounds = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
                used = np.flatnonzero(np.diff(bounds))
                bounds = np.append(bounds[used], len(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array(np.full(len(used), block.as_py())), _binary(_steps(keys, bounds), bounds),
                     _binary(uses.astype(np.int32).ravel(), 2 * bounds)], ["slice", "block", "keys", "uses"])

    return name


def _add_up(table: pa.Table) -> pa.Table:
    """Counts over all blocks of the keys that each block named; the first row also has the slice's totals of words."""
    named = np.concatenate([np.cumsum(steps) for steps in _each(table.column("keys"), np.uint64)])
    uses = _values(table.column("uses"), np.int32).reshape(-1, 2)
    keys, index = np.unique(named, return_inverse=True)
    counts = np.stack([np.bincount(index, column, len(keys)) for column in uses.T], 1).astype(np.int64)
    word = keys & _ONE == 0
    totals = np.zeros((3, table.num_rows), np.int64)
    totals[:, 0] = word.sum(), *counts[word].sum(0)
    bounds = np.cumsum([0, *(len(x.as_buffer()) // 8 for x in table.column("keys"))])
    return pa.table([table.column("block"), table.column("slice"), _binary(counts[index].ravel(), 2 * bounds), *map(pa.array, totals)],
                    ["block", "slice", "counts", "distinct", "in_target", "in_all"])


def own_uses(texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each word or pair, how often its text has it."""
    _, index, uses = np.unique(texts * (keys.max(initial=0) + 1) + keys, return_inverse=True, return_counts=True)
    return uses[index]


def losses(word: np.ndarray, before: np.ndarray, pair: np.ndarray, first: np.ndarray, n_words: np.ndarray, distinct: int) -> np.ndarray:
    """Loss in nats of each word, given a model's counts of it, its predecessor, their pair and all words."""
    alone = (word + 1) / (n_words + distinct)
    seen = np.where(first, SMOOTHING, before)
    return -np.log((np.minimum(pair, seen) + SMOOTHING * alone) / (seen + SMOOTHING))


def score_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` against the documents listed in ``target(doc_id)``.

    Columns: doc_id, n_words, target_loss, background_loss (nats per word) and
    score, their difference: the lower, the closer to the target.  Texts
    without words, null ones included, score 0.  The background counts are
    scaled to the target's number of words, so that smoothing acts on both
    alike.  A text of the target is scored by the other target texts alone, so
    it scores as if it weren't in the target.  Repeated rows count and score
    each time.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    chosen = target.select(F.col("doc_id").alias("target_id")).where("target_id IS NOT NULL").distinct().checkpoint()
    if chosen.count() <= BROADCAST_IDS:  # then texts stay where they are
        chosen = F.broadcast(chosen)
    flagged = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, F.col("doc_id") == F.col("target_id"), "left").select(
        "doc_id", "text", F.col("target_id").isNotNull().alias("target"))
    blocks = flagged.mapInArrow(_pack, "block long, size long, docs binary").checkpoint()
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    named = blocks.select("block", "docs").mapInArrow(
        _name(max(MIN_SLICES, size // SLICE_BYTES)), "slice long, block long, keys binary, uses binary")
    folder = fresh_dir(spark, "word_counts")
    named.groupBy("slice").applyInArrow(
        _add_up, "block long, slice long, counts binary, distinct long, in_target long, in_all long"
    ).write.option("compression", "zstd").parquet(folder)
    del named
    free_shuffles(spark)  # the names are counted now
    counted = spark.read.parquet(folder)
    distinct, in_target, in_all = (x or 0 for x in counted.agg(F.sum("distinct"), F.sum("in_target"), F.sum("in_all")).first())

    def judge(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows, word, pair, texts, first = _read(block.column("docs")[0])
        index = np.unique(np.concatenate([word, pair]), return_inverse=True)[1]
        counts = _values(answers.sort_by("slice").column("counts"), np.int64).reshape(-1, 2)
        word, pair = index[:len(word)], index[len(word):]
        before = np.concatenate([word[:1], word[:-1]])
        n = np.bincount(texts, minlength=rows.num_rows)
        own = rows.column("target").to_numpy()[texts]
        own_word, own_pair = own * own_uses(texts, word), own * own_uses(texts, pair)
        own_before = np.concatenate([own_word[:1], own_word[:-1]])
        total = in_target - own * n[texts]
        scale, (target_uses, all_uses) = total / max(1, in_all), counts.T
        near, far = (np.bincount(texts, x, rows.num_rows) / np.maximum(n, 1) for x in (
            losses(target_uses[word] - own_word, target_uses[before] - own_before, target_uses[pair] - own_pair, first, total, distinct),
            losses(all_uses[word] * scale, all_uses[before] * scale, all_uses[pair] * scale, first, total, distinct)))
        return pa.table([rows.column("doc_id"), *map(pa.array, (n, near, far, near - far))],
                        ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    return blocks.select("block", "docs").groupBy("block").cogroup(counted.select("block", "slice", "counts").groupBy("block")).applyInArrow(
        judge, "doc_id long, n_words long, target_loss double, background_loss double, score double")


def closeness_to_good_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How close all documents are to those labelled as of good quality."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), good)
