"""Stretches of text that repeat with a period, found in a compressed form of the texts.

Re-Pair replaces repeated pairs of neighbouring words, then of the symbols
that stand for them, until no pair repeats; what is left is joined two by two
until one symbol stands for each text.  A stretch lies across the middle of
the smallest symbol that holds it.  So each symbol is searched once, around
its middle, however often it occurs; finds are carried to all places where the
symbol stands, and those that are part of a longer stretch are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meeplelens.llm.text_bytes import WHITE_SPACE, SubstringHashes, mix, owner, pieces, tokens

MIN_WORDS, MIN_PERIODS = 24, 3
SEARCHED_AT_ONCE = 1 << 20

# A run has at least half its words on one side of any place inside it: at least 12, and at least 1.5 periods.
# Those repeat one period further on, which leaves a match of at least 4 words.
_HALF, _MATCH = MIN_WORDS // 2, 4


class Grammar(NamedTuple):
    """Symbols made of two others each; words come first and have neither."""

    left: np.ndarray
    right: np.ndarray
    length: np.ndarray  # in words
    at: np.ndarray      # one place where the symbol stands
    roots: np.ndarray   # the symbol of each text that has words, and where it starts
    starts: np.ndarray


def _ranks(symbols: np.ndarray, maybe: np.ndarray) -> np.ndarray:
    """For each place the rank of the pair that begins there: higher if it occurs more often, -1 if only once.

    Only places in ``maybe`` are looked at; those of single pairs are taken out, as such pairs stay single.
    """
    rank, places = np.full(len(symbols), -1, np.int64), np.flatnonzero(maybe)
    _, pair, uses = np.unique(symbols[places] * (symbols.max() + 1) + symbols[places + 1],
                              return_inverse=True, return_counts=True)
    often = uses[pair] > 1
    maybe[places[~often]] = False
    rank[places[often]] = (uses[pair] * len(uses) + pair)[often]
    return rank


def _peaks(rank: np.ndarray) -> np.ndarray:
    """Places that outrank both neighbours; of a stretch of equal ones, every other, so that no two touch."""
    edges = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    height = np.concatenate([[-1], rank[edges], [-1]])
    top = (height[1:-1] > height[:-2]) & (height[1:-1] > height[2:])
    sizes = np.diff(np.append(edges, len(rank)))
    return np.flatnonzero(np.repeat(top, sizes) & ((np.arange(len(rank)) - np.repeat(edges, sizes)) % 2 == 0))


def compress(words: np.ndarray, bounds: np.ndarray) -> Grammar:
    """Re-Pair over word numbers, without pairs across the ``bounds`` of texts.

    In each pass, all pairs that occur more often than the pairs beside them
    are replaced at once, as they don't touch each other.
    """
    total = int(words.max(initial=-1)) + 1
    somewhere = np.zeros(total, np.int64)
    somewhere[words] = np.arange(len(words))
    made = [(np.zeros(total, np.int64), np.zeros(total, np.int64), np.ones(total, np.int64), somewhere)]
    symbols, starts, sizes = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    last = np.zeros(len(words), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    maybe, repeated = ~last, True
    while not last.all():
        if repeated:
            rank = _ranks(symbols, maybe)
            repeated = maybe.any()
        if not repeated:
            rank = np.where(last, -1, 0)
        i = _peaks(rank)
        if repeated:
            _, example, name = np.unique(rank[i], return_index=True, return_inverse=True)
        else:
            example = name = np.arange(len(i))
        sizes[i] += sizes[i + 1]
        one = i[example]
        made.append((symbols[one], symbols[one + 1], sizes[one], starts[one]))
        symbols[i] = total + name
        total += len(example)
        last[i] = last[i + 1]
        maybe[i] = maybe[np.maximum(i - 1, 0)] = True
        keep = np.ones(len(symbols), bool)
        keep[i + 1] = False
        symbols, starts, sizes, last, maybe = symbols[keep], starts[keep], sizes[keep], last[keep], maybe[keep]
        maybe &= ~last
    return Grammar(*map(np.concatenate, zip(*made, strict=True)), symbols, starts)


def _common(hashes: SubstringHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, at most ``most``; before them if ``step`` is -1."""
    low, high = np.zeros_like(most), most.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        ends = (a, a + middle, b, b + middle) if step > 0 else (a - middle, a, b - middle, b)
        same = hashes.between(*ends[:2]) == hashes.between(*ends[2:])
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    return low


def _ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges 1 to ``sizes``: which one, and the number in it."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - (np.cumsum(sizes) - sizes)[which] + 1


def _runs_inside(words: np.ndarray, g: Grammar) -> np.ndarray:
    """Runs across the middle of each symbol, cut off at its ends: symbol, first word in it, length, period."""
    long = np.flatnonzero(g.length >= MIN_WORDS)
    found = [np.zeros((4, 0), np.int64)]
    if not len(long):
        return found[0]
    hashes = SubstringHashes(words, mix(np.arange(int(words.max()) + 1, dtype=np.uint64) + np.uint64(1)))
    match = hashes.windows(_MATCH)
    batch = np.cumsum(g.length[long]) // SEARCHED_AT_ONCE
    for x in np.split(long, np.flatnonzero(np.diff(batch)) + 1):
        start, end = g.at[x], g.at[x] + g.length[x]
        middle = start + g.length[g.left[x]]
        for side, room in ((1, end - middle), (-1, middle - start)):
            which, period = _ranges(np.where(room >= _HALF, np.minimum(room * 2 // 3, room - _MATCH), 0))
            place = middle[which] - (0 if side > 0 else _MATCH)
            same = match[place] == match[place + side * period]
            which, period = which[same], period[same]
            a = middle[which] - (0 if side > 0 else period)
            b = a + period
            before = _common(hashes, a, b, a - start[which], -1)
            length = before + period + _common(hashes, a, b, end[which] - b, 1)
            keep = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            found.append(np.stack([x[which], a - before - start[which], length, period])[:, keep])
    runs = np.concatenate(found, 1)
    # Multiples of a period give the same run again.
    runs = runs[:, np.lexsort((runs[3], runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:3, 1:] != runs[:3, :-1]).any(0)
    return runs[:, new]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in texts of word numbers, by start and period.

    A run is a stretch of at least ``MIN_WORDS`` words and ``MIN_PERIODS``
    periods that can't be extended within its text.
    """
    g = compress(words, bounds)
    symbol, start, length, period = _runs_inside(words, g)
    first, after = np.searchsorted(symbol, np.arange(len(g.length)), "left"), np.searchsorted(symbol, np.arange(len(g.length)), "right")
    x, at, placed = g.roots, g.starts, [np.zeros((3, 0), np.int64)]
    while len(x):
        which, nth = _ranges(after[x] - first[x])
        run = first[x][which] + nth - 1
        placed.append(np.stack([at[which] + start[run], length[run], period[run]]))
        x, at = np.concatenate([g.left[x], g.right[x]]), np.concatenate([at, at + g.length[g.left[x]]])
        x, at = x[g.length[x] >= MIN_WORDS], at[g.length[x] >= MIN_WORDS]
    start, length, period = np.concatenate(placed, 1)
    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    reach = period * (len(words) + 1) + start + length
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1]) if len(reach) else np.zeros(0, bool)
    start, length, period = start[whole], length[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, ends = starts[keep], ends[keep]
    texts = owner(starts, bounds)
    follows = np.append(False, texts[1:] == texts[:-1])[:len(texts)]
    change = np.zeros(len(data) + 1, np.int8)
    begin = starts - follows  # with the white space before it
    np.add.at(change, begin, 1)
    np.add.at(change, ends, -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) > 0
    out = data[kept]
    lengths = np.bincount(texts, ends - begin, len(bounds) - 1).astype(np.int64)
    places = np.cumsum(ends - begin) - (ends - begin)
    out[places[follows]] = ord(" ")
    return pa.Array.from_buffers(pa.large_string(), len(lengths),
                                 [None, pa.py_buffer(np.append(0, np.cumsum(lengths))), pa.py_buffer(out)])


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Find stretches of words that repeat with a period in ``docs(doc_id, text)``, and texts without the repeats.

    Words are parted by ASCII white space and compared as written.  Columns:
    doc_id, n_words, runs (start, length and period in words, by start and
    then period) and text: the words that no run holds after its first period,
    joined by one space.  Null texts have no words; repeated rows are reported
    each time.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in pieces(batches):
            hashes, starts, ends = tokens(data, bounds, ~WHITE_SPACE)
            words = np.unique(hashes, return_inverse=True)[1]
            firsts = np.searchsorted(starts, bounds)
            start, length, period = find_runs(words, firsts)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            texts = owner(start, firsts)
            runs = pa.StructArray.from_arrays([pa.array(start - firsts[texts]), pa.array(length), pa.array(period)],
                                              ["start", "length", "period"])
            places = np.searchsorted(texts, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(firsts)), pa.ListArray.from_arrays(places, runs),
                 _collapsed(data, bounds, starts, ends, np.cumsum(change[:-1]) == 0).cast(pa.string())],
                ["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def summarise(found: DataFrame) -> DataFrame:
    """Per row of ``collapse_repeats``: number of runs, the run with the most periods, and checksums.

    The strongest run has the greatest exact length / period, then the smallest
    start and period; its four columns are null without a run.
    """
    def stronger(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("best", F.reduce("runs", none, stronger)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
