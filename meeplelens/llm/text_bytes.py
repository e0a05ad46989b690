"""Text columns as numpy arrays of UTF-8 bytes, one bounded piece at a time.

Jobs that look at every byte of a corpus run inside ``mapInArrow``.  These
helpers hand them the bytes of a batch without building Python strings, and
hash many substrings at once from running sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTER = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins (one more entry at the end).

    A null text counts as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(bounds) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        data, bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            yield (batch.slice(start, stop - start), data[bounds[start]:bounds[stop]],
                   bounds[start:stop + 1] - bounds[start])
            start = stop


def owner(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of the text that holds each byte position."""
    return np.searchsorted(bounds, positions, "right") - 1


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of true bytes; runs end where a text ends."""
    inner = bounds[1:-1]
    inner = inner[inner < len(mask)]
    before = np.zeros(len(mask) + 1, bool)
    before[1:] = mask
    first = mask & ~before[:-1]
    first[inner] = mask[inner]
    after = np.zeros(len(mask), bool)
    after[:-1] = mask[1:]
    after[inner[inner > 0] - 1] = False
    return np.flatnonzero(first), np.flatnonzero(mask & ~after) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class SubstringHashes:
    """Hashes of any substrings of one array of bytes, each in constant time."""

    def __init__(self, data: np.ndarray, letters: np.ndarray = _LETTER):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * powers(_BASE, len(data)), out=self._sums[1:])
        self._undo = powers(_BASE_INVERSE, len(data) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._undo[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position that has so many."""
        return mix((self._sums[length:] - self._sums[:-length]) * self._undo[:-length])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every white-space separated word with A-Z lower-cased, its text and its first byte."""
    starts, ends = runs(~WHITE_SPACE[data], bounds)
    return SubstringHashes(LOWER[data]).between(starts, ends), owner(starts, bounds), starts


def joined(entries: pa.Array, ids: pa.Array) -> pa.Array:
    """For each list of ids the byte strings they index in ``entries`` (large binary), one after another.

    A null list stays null.
    """
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    chosen = entries.take(ids.flatten())
    _, offsets, data = chosen.buffers()
    bounds = np.frombuffer(offsets, np.int64)[:len(chosen) + 1][np.append(0, np.cumsum(lengths))]
    out = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")])
    return pc.if_else(ids.is_valid(), out, pa.scalar(None, pa.large_binary()))


def tokens(data: np.ndarray, bounds: np.ndarray, member: np.ndarray,
           fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every maximal run of ``member`` bytes within a text.

    ``fold`` maps bytes before hashing.  Hashes are made for a stretch of
    ``PIECE_BYTES`` at a time, so a long text needs little more memory than its bytes.
    """
    starts, ends = runs(member[data], bounds)
    hashes, done = np.zeros(len(starts), np.uint64), 0
    while done < len(starts):
        first = starts[done]
        stop = max(done + 1, int(np.searchsorted(ends, first + PIECE_BYTES, "right")))
        part = data[first:ends[stop - 1]]
        hashes[done:stop] = SubstringHashes(part if fold is None else fold[part]).between(
            starts[done:stop] - first, ends[done:stop] - first)
        done = stop
    return hashes, starts, ends
