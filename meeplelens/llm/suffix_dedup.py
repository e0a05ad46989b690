"""Removal of long byte strings that occur more than once in a corpus.

Every string of the given length belongs to an anchor: of the short strings
in it, the one with the smallest hash.  Equal strings have equal anchors, so
the corpus can be dealt out by anchor, and whatever has an anchor that occurs
only once is left out early.  Each shard sorts the suffixes of its texts by
Larsson and Sadakane's refinement; common prefixes of neighbours, found in
text order as Kasai's algorithm does, show which strings repeat.  An anchor
with very many texts is split over several shards, each of which passes on a
sorted list of the strings it holds once; lists are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.llm.text_bytes import SubstringHashes, pieces
from meeplelens.session import checkpoint_root

LENGTH = 200
ANCHOR = 20
SHARD_BYTES = 1 << 20
SPLIT_REGIONS = 10_000

_SYMBOLS = 7  # of 9 bits each, in one integer


def _packed(symbols: np.ndarray) -> np.ndarray:
    """The next ``_SYMBOLS`` symbols from every position; after an end mark (0), nothing counts."""
    padded = np.concatenate([symbols, np.zeros(_SYMBOLS, np.int64)])
    out, open_ = np.zeros(len(symbols), np.int64), np.ones(len(symbols), bool)
    for k in range(_SYMBOLS):
        symbol = padded[k:k + len(symbols)]
        open_ &= symbol > 0
        out = out << 9 | np.where(open_, symbol, 0)
    return out


def suffix_array(packed: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, from ``_packed`` symbols; end marks differ from each other and come first.

    Groups of suffixes that are equal so far are refined by the ranks of what
    follows, which doubles the compared length each time.
    """
    n = len(packed)
    order = np.argsort(packed, kind="stable")
    sorted_ = packed[order]
    first = np.ones(n, bool)
    first[1:] = (sorted_[1:] != sorted_[:-1]) | (sorted_[1:] & 511 == 0)
    rank, h = np.empty(n, np.int64), _SYMBOLS
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    while True:
        alone = first & np.append(first[1:], True)
        at = np.flatnonzero(~alone)
        if not len(at):
            return order
        suffixes = order[at]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + h, n - 1)]
        by_key = np.argsort(key)
        order[at], key = suffixes[by_key], key[by_key]
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        first[at] = new
        rank[order[at]] = np.maximum.accumulate(np.where(new, at, 0))
        h *= 2


def common_prefixes(symbols: np.ndarray, packed: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``order``, how many symbols its suffix shares with the one before.

    In text order the length falls by one from a suffix to the next if the
    symbols before both neighbours are equal, so only the others are compared.
    """
    n = len(symbols)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    place = np.arange(n)
    follows = (place > 0) & (before > 0)
    follows &= (symbols[place - 1] == symbols[before - 1]) & (symbols[place - 1] > 0)
    fresh = np.flatnonzero(~follows)
    length, open_ = np.zeros(len(fresh), np.int64), np.flatnonzero(before[fresh] >= 0)
    while len(open_):
        a, b = fresh[open_] + length[open_], before[fresh[open_]] + length[open_]
        x, y = packed[a], packed[b]
        whole = (x == y) & (x & 511 > 0)
        same, going = np.zeros(len(open_), np.int64), np.ones(len(open_), bool)
        for k in range(_SYMBOLS - 1, -1, -1):
            p, q = x >> 9 * k & 511, y >> 9 * k & 511
            going &= (p == q) & (p > 0)
            same += going
        length[open_] += same
        open_ = open_[whole]
    source = np.maximum.accumulate(np.where(follows, 0, np.cumsum(~follows) - 1))
    return ((length + fresh)[source] - place)[order]


def repeated_starts(texts: list[bytes], weights: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, whether the string of ``length`` bytes from each start that has so many occurs again.

    A text with a weight over 1 stands for several places.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    symbols = np.zeros(ends[-1], np.int64)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    symbols[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    packed = _packed(symbols)
    order = suffix_array(packed)
    long_ = common_prefixes(symbols, packed, order) >= length
    repeated = np.zeros(len(symbols), bool)
    repeated[order] = long_ | np.append(long_[1:], False)
    return [repeated[b - 1 - s:b - length] | (w > 1) for s, b, w in zip(sizes, ends, weights, strict=True)]


def _anchored(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each stretch of strings with one anchor, and the anchor's hash."""
    hashes = SubstringHashes(data)
    grams, width = hashes.windows(ANCHOR), length - ANCHOR + 1
    n = len(data) - length + 1
    blocks = np.full(-(-(len(grams) + width) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(grams)] = grams
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    lowest = np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
    # Strings don't cross from one text into the next.
    valid = np.zeros(n + 1, np.int64)
    sizes = np.diff(bounds)
    valid[bounds[:-1][sizes >= length]] += 1
    np.add.at(valid, (bounds[1:] - length + 1)[sizes >= length], -1)
    valid = np.cumsum(valid)[:n] > 0
    new = valid.copy()
    # The next string has another anchor, maybe an equal one further on, when this one's stands at its start.
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~valid[:-1] | (grams[:n - 1] == lowest[:-1])
    new[bounds[:-1][sizes >= length]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    gap = np.flatnonzero(valid & ~np.append(valid[1:], False))
    return first, np.minimum(last, gap[np.searchsorted(gap, first)]), lowest[first]


def _regions(rows: DataFrame, length: int) -> DataFrame:
    """Stretches of every text: row, start, n (strings), anchor and region, a hash of the stretch's bytes."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in pieces(batches):
            if len(data) < length:
                continue
            first, last, anchor = _anchored(data, bounds, length)
            text = np.searchsorted(bounds, first, "right") - 1
            region = SubstringHashes(data).between(first, last + length)
            row = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[text]), pa.array((first - bounds[text]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), pa.array(anchor.view(np.int64)),
                 pa.array(region.view(np.int64))], ["row", "start", "n", "anchor", "region"])

    return rows.mapInArrow(cut, "row long, start int, n int, anchor long, region long")


def _shared_anchors(regions: DataFrame) -> DataFrame:
    """Anchors that occur more than once, and how often.

    Each task sends its anchors in one list per partition of the next stage,
    which takes a third of the room that rows would.
    """
    parts = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = np.sort(np.concatenate([np.zeros(0, np.int64), *(b.column(0).to_numpy() for b in batches)]))
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)])
        anchors, uses = anchors[first], np.diff(np.append(first, len(anchors)))
        part = anchors % parts
        for k in np.unique(part):
            own = part == k
            yield pa.RecordBatch.from_arrays(
                [pa.array([k]), pa.array([anchors[own].tobytes()], pa.binary()),
                 pa.array([np.minimum(uses[own], 1 << 30).astype(np.int32).tobytes()], pa.binary())],
                ["part", "anchors", "uses"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        anchors = np.frombuffer(b"".join(r["anchors"] for r in rows), np.int64)
        known, index = np.unique(anchors, return_inverse=True)
        uses = np.bincount(index, np.frombuffer(b"".join(r["uses"] for r in rows), np.int32), len(known)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(known[uses > 1]), pa.array(uses[uses > 1])], ["anchor", "uses"])

    dealt = regions.select("anchor").mapInArrow(deal, "part long, anchors binary, uses binary")
    return dealt.repartition(parts, "part").mapInArrow(count, "anchor long, uses long")


def _packed_texts(rows: DataFrame) -> DataFrame:
    """row, doc_id, size and the compressed text, which is what joins have to move."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch, data, bounds in pieces(batches):
            packed = [codec.compress(data[a:b].tobytes(), asbytes=True) for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(bounds)), pa.array(packed, pa.binary())],
                ["row", "doc_id", "size", "packed"])

    return rows.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "row long, doc_id long, size long, packed binary")


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, pa.StructArray]]:
    """Each row's batch, place and text, and its list of parts."""
    codec = pa.Codec("zstd")
    for batch in batches:
        size, packed, parts = (batch.column(k) for k in range(3))
        sizes, ends = size.to_pylist(), parts.offsets.to_pylist()
        for i in range(batch.num_rows):
            text = codec.decompress(packed[i].as_buffer(), sizes[i]) if sizes[i] else b""
            yield batch, i, np.frombuffer(text, np.uint8), parts.values[ends[i]:ends[i + 1]]


def _shard_repeats(length: int):
    """Sort shards and return which starts repeat; for split anchors, also hashes of each text's strings.

    Starts are packed bits: none at all if every start repeats, null if no start does.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        for batch in batches:
            for r in batch.to_pylist():
                if size >= SHARD_BYTES and (r["shard"] != held[-1]["shard"]):
                    yield solve(held)
                    held, size = [], 0
                held.append(r)
                size += len(r["text"])
        if held:
            yield solve(held)

    def solve(rows: list[dict]) -> pa.RecordBatch:
        repeats = repeated_starts([r["text"] for r in rows], np.array([r["copies"] for r in rows]), length)
        strings = [np.unique(SubstringHashes(np.frombuffer(r["text"], np.uint8)).windows(length).view(np.int64))
                   if r["split"] else [] for r in rows]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], pa.int64()) for c in ("anchor", "region")]
            + [pa.array([b"" if x.all() else np.packbits(x).tobytes() if x.any() else None for x in repeats], pa.binary()), pa.array(strings, pa.list_(pa.int64()))],
            ["anchor", "region", "again", "strings"])

    return search


def _covered(text: np.ndarray, parts: pa.StructArray, length: int) -> np.ndarray:
    """Which bytes of a text lie in its repeated strings."""
    first, n = (parts.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    again, elsewhere = parts.field(2), parts.field(3)
    whole = pc.fill_null(pc.equal(pc.binary_length(again), 0), False).to_numpy(zero_copy_only=False)
    change = np.bincount(first[whole], minlength=len(text) + 1) - np.bincount(
        (first + n + length - 1)[whole], minlength=len(text) + 1)
    for i in np.flatnonzero(~whole).tolist():
        a, size = first[i], n[i]
        some = np.zeros(size, bool)
        if again[i].is_valid:
            some |= np.unpackbits(np.frombuffer(again[i].as_buffer(), np.uint8), count=size).astype(bool)
        if elsewhere[i].is_valid:
            known = elsewhere[i].values.to_numpy()
            own = SubstringHashes(text[a:a + size + length - 1]).windows(length).view(np.int64)
            some |= known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
        starts = a + np.flatnonzero(some)
        change[starts] += 1
        change[starts + length] -= 1
    return np.cumsum(change)[:-1] > 0


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut repeated strings of ``length`` bytes out of every row of ``docs(doc_id, text)``.

    Each byte goes that lies in a string which also starts at another place,
    in the same text or another; none stays as an original.  Columns: doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept (the bytes
    that stay).  A null text counts as empty; repeated rows are copies of each
    other.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    regions = _regions(rows.select("row", "text"), length)
    found = regions.join(_shared_anchors(regions), "anchor").checkpoint()
    distinct = found.groupBy("anchor", "region").agg(
        F.count(F.lit(1)).alias("copies"), F.max("uses").alias("uses"), F.min(F.struct("row", "start", "n")).alias("at"))
    salt = F.pmod("region", F.ceil(F.col("uses") / SPLIT_REGIONS))
    wanted = distinct.groupBy("at.row").agg(F.collect_list(F.struct(
        F.col("at.start").alias("start"), F.col("at.n").alias("n"), "anchor", "region", "copies",
        F.xxhash64("anchor", salt).alias("shard"), (F.col("uses") > SPLIT_REGIONS).alias("split"))).alias("parts"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "anchor", "region", "copies", "split"]
        for _, _, text, parts in _unpacked(batches):
            first, n = parts.field("start").to_pylist(), parts.field("n").to_pylist()
            strings = [text[a:a + k + length - 1].tobytes() for a, k in zip(first, n, strict=True)]
            yield pa.RecordBatch.from_arrays([*map(parts.field, names), pa.array(strings, pa.binary())], [*names, "text"])

    packed = _packed_texts(rows)
    texts = packed.join(wanted, "row").select("size", "packed", "parts").mapInArrow(
        extract, "shard long, anchor long, region long, copies long, split boolean, text binary")
    solved = texts.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _shard_repeats(length), "anchor long, region long, again binary, strings array<long>").checkpoint()
    # What texts in different shards share is known only here; each text later looks up which of its strings it is.
    held = solved.select("anchor", "region", F.explode("strings").alias("string")).distinct()
    crossing = held.groupBy("string").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    elsewhere = held.join(crossing, "string").groupBy("anchor", "region").agg(
        F.array_sort(F.collect_list("string")).alias("elsewhere"))
    marks = solved.select("anchor", "region", "again").join(elsewhere, ["anchor", "region"], "left").where(
        "again IS NOT NULL OR elsewhere IS NOT NULL")
    by_row = found.join(marks, ["anchor", "region"]).groupBy("row").agg(
        F.collect_list(F.struct("start", "n", "again", "elsewhere")).alias("parts"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0
        for batch, i, text, parts in _unpacked(batches):
            gone = _covered(text, parts, length) if len(parts) else np.zeros(len(text), bool)
            spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
            out.append((batch.column(3)[i].as_py(), len(text), int(gone.sum()), spans, text[~gone].tobytes()))
            size += len(text)
            if size > SHARD_BYTES:
                yield table(out)
                out, size = [], 0
        if out:
            yield table(out)

    def table(out: list[tuple]) -> pa.RecordBatch:
        *numbers, kept = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers), pa.array(kept, pa.binary())],
                                          ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return packed.join(by_row, "row", "left").select("size", "packed", "parts", "doc_id").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated strings in all documents, with a checksum of what stays."""
    return find_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
