"""SentencePiece encoding and decoding, with giant texts cut into chunks.

Encoding is the best path through the pieces that match a text.  A path
weighs 0 if the model's merges keep all its neighbours apart, else minus
infinity; exactly one path weighs 0, and it is the model's own encoding.

A giant text is cut anywhere.  The state at a cut is the piece that reaches
or crosses it.  Each chunk yields a matrix with the best weight from every
state at its start to every state at its end; matrices combine by (max, +),
which is associative.  Once the states on the best path are known, every chunk
finds its own pieces without the others.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.llm.text_bytes import joined
from meeplelens.session import checkpoint_root

SPACE = "▁"
CHUNK_CHARS = 32_768
_KEPT = 400_000
_ROWS = 64

State = tuple[int, int, str]  # start and end against the cut, and the piece


class _Words(dict):
    """Ids of the words met so far, up to a fixed number; common words come early."""

    def __init__(self, model: PieceModel):
        self.model = model

    def __missing__(self, word: str) -> tuple[int, ...]:
        n = len(word)
        ids = tuple(self.model.trace(self.model.paths(word, 0, "", n), 0, n))
        if len(self) < _KEPT and n <= 64:
            self[word] = ids
        return ids


class PieceModel:
    """Pieces, merge order and allowed neighbours of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.library = model
        ids = range(model.vocab_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.order = {self.texts[i]: (-model.get_score(i)) for i in plain}
        self.bytes = {int(self.texts[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        values = {i: bytes([value]) for value, i in self.bytes.items()}
        self.spelled = pa.array([b"" if model.is_control(i) else values.get(i, self.texts[i].replace(SPACE, " ").encode())
                                 for i in ids], pa.large_binary())
        self.longest = max(map(len, self.ids))
        self.joints = {a + b for piece in self.ids for a, b in zip(piece, piece[1:], strict=False)}
        # No piece goes on from a letter to a space, so words are encoded one by one, unless a model has such pieces.
        inside = any(joint[1] == SPACE != joint[0] for joint in self.joints)
        self.stretches = (lambda text: [text]) if inside else re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        self.words = _Words(self)
        self._steps: dict[str, list[tuple[float, str, str]] | None] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def steps(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that build a piece, in order: rank, and the outer parts after it.

        None if the model's merges never arrive at the piece.  Earlier pieces
        of the vocabulary merge first, and equal ones from the left.
        """
        if piece not in self._steps:
            parts, done = list(piece), []
            while len(parts) > 1:
                rank, at = min((self.order.get(x + y, math.inf), i)
                               for i, (x, y) in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == math.inf:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                done.append((rank, parts[0], parts[-1]))
            self._steps[piece] = done + [(math.inf, "", "")] if len(parts) == 1 else None
        return self._steps[piece]

    def apart(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``before`` (empty: anything): no merge joins them while either is built."""
        key = before, piece
        known = self._apart.get(key)
        if known is None:
            known = self.steps(piece) is not None and (
                not before or before[-1] + piece[0] not in self.joints or self._never_joined(before, piece))
            if len(self._apart) < _KEPT:
                self._apart[key] = known
        return known

    def _never_joined(self, before: str, piece: str) -> bool:
        left, right = iter(self.steps(before)), iter(self.steps(piece))
        (a, _, edge_a), (b, edge_b, _) = next(left), next(right)
        end, start = before[-1], piece[0]
        while True:
            across = self.order.get(end + start, math.inf)
            if across < a and across <= b:
                return False
            if a == b == math.inf:
                return True
            if a <= b:
                end, (a, _, edge_a) = edge_a, next(left)
            else:
                start, (b, edge_b, _) = edge_b, next(right)

    def paths(self, text: str, start: int, before: str, end: int) -> list[tuple[str, int] | None]:
        """The last piece, and where it starts, of the best path from ``start`` to every position up to ``end``.

        All allowed paths weigh 0, so the first one found is the best.
        """
        ids, known, longest = self.ids, self._apart, self.longest
        last, origin = [None] * (end + 1), [0] * (end + 1)
        last[start] = before
        for j in range(start + 1, end + 1):
            for i in range(j - 1, max(start, j - longest) - 1, -1):
                piece = text[i:j]
                if piece in ids or i == j - 1:
                    pair = last[i], piece
                    allowed = known.get(pair)
                    if allowed is None:
                        allowed = pair[0] is not None and self.apart(*pair)
                    if allowed:
                        last[j], origin[j] = piece, i
                        break
        return [None if piece is None else (piece, i) for piece, i in zip(last, origin, strict=True)]

    def trace(self, best: list, start: int, end: int) -> list[int]:
        """Ids of the pieces on the best path from ``start`` to ``end``; unknown letters become their bytes."""
        pieces = []
        while end > start:
            piece, end = best[end]
            pieces.append(piece)
        out: list[int] = []
        for piece in reversed(pieces):
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a normalised text, or of a part of one that begins and ends between pieces."""
        return list(chain.from_iterable(map(self.words.__getitem__, self.stretches(text))))

    def decode(self, ids: pa.Array) -> list[str | None]:
        """The text of each list of ids, without the space that encoding puts first; null for null."""
        return [x.as_buffer().to_pybytes().decode(errors="replace").removeprefix(" ") if x.is_valid else None
                for x in joined(self.spelled, ids)]

    def forget(self) -> None:
        """Give back the memory of all words and neighbours met so far; a Python process outlives its task."""
        self.words.clear()
        self._apart.clear()
        self._steps.clear()

    def states(self, text: str, cut: int) -> list[State]:
        """Pieces that start before a cut and end at or after it; at the start of a text there is one empty state."""
        if cut == 0:
            return [(0, 0, "")]
        return [(i - cut, j - cut, text[i:j])
                for i in range(max(0, cut - self.longest), cut) for j in range(cut, min(len(text), i + self.longest) + 1)
                if text[i:j] in self.ids or j == i + 1]

    def _break(self, text: str, places: range) -> int | None:
        """The first of ``places`` that no piece crosses."""
        return next((i for i in places if text[i - 1:i + 1] not in self.joints), None)

    def transfer(self, text: str, a: int, b: int) -> np.ndarray:
        """Best weights from the states at cut ``a`` to those at cut ``b``.

        The cuts are more than two pieces apart, and ``text`` reaches a piece
        beyond both.  All states go on alike from a place that no piece crosses.
        """
        first, last = self.states(text, a), self.states(text, b)
        merged = self._break(text, range(a + self.longest, b - self.longest))
        if merged is not None:
            parted = self._break(text, range(b - self.longest, merged - 1, -1))
            onward = self.paths(text, parted, "", b)
        out = np.full((len(first), len(last)), -math.inf)
        for i, (_, end, piece) in enumerate(first):
            if merged is None:
                onward = self.paths(text, a + end, piece, b)
            elif self.paths(text, a + end, piece, merged)[merged] is None:
                continue
            for k, (start, _, following) in enumerate(last):
                before = onward[b + start]
                if before is not None and self.apart(before[0], following):
                    out[i, k] = 0.0
        return out

    def between(self, text: str, a: int, b: int, first: State, last: State) -> list[int]:
        """Ids of the pieces after state ``first`` at cut ``a``, up to and with state ``last`` at cut ``b``."""
        start, end = a + first[1], b + last[0]
        stop = self._break(text, range(start + 1, end)) or end
        final = self.ids.get(last[2])
        return [*self.trace(self.paths(text, start, first[2], stop), start, stop), *self.encode(text[stop:end]),
                *([final] if final is not None else [self.bytes[x] for x in last[2].encode()])]


@lru_cache(1)
def load(path: str) -> PieceModel:
    """The model, read once in each Python process."""
    return PieceModel(path)


def normalised(text: str) -> str:
    """A text as the model sees it: spaces are letters, and one comes first."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def _chunks(path: str, chars: int):
    """Cut giant texts into chunks of equal size, each with the letters around that pieces could reach."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach, key = load(path).longest, TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text, key = normalised(text.as_py()), key + 1
                cuts = np.linspace(0, len(text), -(-len(text) // chars) + 1).astype(int).tolist()
                for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    start = max(0, a - reach)
                    yield pa.RecordBatch.from_pylist(
                        [{"key": key, "n": n, "doc_id": doc_id, "a": a - start, "b": b - start, "text": text[start:b + reach]}],
                        pa.schema([("key", pa.int64()), ("n", pa.int64()), ("doc_id", pa.int64()), ("a", pa.int64()),
                                   ("b", pa.int64()), ("text", pa.string())]))

    return cut


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring stretches: the best sum over all states between them."""
    return np.stack([(row[:, None] + b).max(0) for row in a])


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every cut on the best path through a text's transfer matrices.

    Neighbours are combined two by two until one matrix stands for the text.
    Once the states at the ends of a pair are known, so is the one between.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([combined(*below[i:i + 2]) if i + 1 < len(below) else below[i] for i in range(0, len(below), 2)])
    states = [0, int(levels[-1][0][0].argmax())]
    for below in levels[-2::-1]:
        pairs = [int((below[i][states[i // 2]] + below[i + 1][:, states[i // 2 + 1]]).argmax()) for i in range(0, len(below) - 1, 2)]
        spread = [state for two in zip(states, pairs, strict=False) for state in two]
        states = [*spread, *states[len(pairs):]]
    return states


def _choose(table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: r["n"])
    path = best_states([np.array(r["weights"]).reshape(-1, r["width"]) for r in rows])
    return pa.table({"key": [r["key"] for r in rows], "n": [r["n"] for r in rows], "first": path[:-1], "last": path[1:]})


def _encode_giants(giants: DataFrame, path: str, chars: int) -> DataFrame:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(path)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                r = row.to_pylist()[0]
                found = model.transfer(r["text"], r["a"], r["b"])
                yield pa.RecordBatch.from_arrays(
                    [row.column(0), row.column(1), pa.array([found.shape[1]], pa.int64()),
                     pa.array([found.ravel()], pa.list_(pa.float64()))], ["key", "n", "width", "weights"])
        model.forget()

    def trace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(path)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                r = row.to_pylist()[0]
                ids = model.between(r["text"], r["a"], r["b"], model.states(r["text"], r["a"])[r["first"]],
                                    model.states(r["text"], r["b"])[r["last"]])
                yield pa.RecordBatch.from_arrays([*row.columns[:3], pa.array([ids], pa.list_(pa.int32()))],
                                                 ["key", "n", "doc_id", "ids"])
        model.forget()

    chunks = giants.mapInArrow(_chunks(path, chars), "key long, n long, doc_id long, a long, b long, text string")
    chunks = chunks.repartition("key", "n").checkpoint()
    chosen = chunks.select("key", "n", "a", "b", "text").mapInArrow(
        measure, "key long, n long, width long, weights array<double>"
    ).groupBy("key").applyInArrow(_choose, "key long, n long, first long, last long")
    parts = chunks.join(chosen, ["key", "n"]).select("key", "n", "doc_id", "a", "b", "text", "first", "last").mapInArrow(
        trace, "key long, n long, doc_id long, ids array<int>")
    return parts.groupBy("key").agg(F.first("doc_id").alias("doc_id"),
                                    F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("parts")).select(
        "doc_id", F.flatten("parts.ids").alias("ids"))


def encode_texts(docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """doc_id and ids of every row of ``docs(doc_id, text)``, as the byte-pair model file ``model`` encodes it.

    Null and empty texts have no ids; repeated rows are encoded each time.
    Texts from ``chunk_chars`` characters on are encoded in chunks, which must
    be longer than four pieces; shorter ones go to the library as they are.
    """
    checkpoint_root(docs.sparkSession)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(model)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                found = codec.library.encode([t or "" for t in part.column(1).to_pylist()], num_threads=1)
                ids = [np.array(x, np.int32) for x in found]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                                                 ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    giant = F.coalesce(F.length("text") >= chunk_chars, F.lit(False))
    return rows.where(~giant).mapInArrow(encode, "doc_id long, ids array<int>").unionByName(
        _encode_giants(rows.where(giant), model, chunk_chars))


def with_texts(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and the decoded text of every row of ``encoded(doc_id, ids)``; null ids give a null text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(model)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(codec.decode(part.column(1)), pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of every row of ``encoded(doc_id, ids)``; null ids give a null text."""
    return with_texts(encoded, model).select("doc_id", "text")


def document_pieces(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of all documents and a checksum of the text that they decode to.

    The folder of tokenizer files defaults to ``TOKENIZER_DIR``.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)
    return with_texts(encoded, model).select(
        "doc_id", "ids", F.size("ids").alias("n_pieces"), F.sha2("text", 256).alias("text_sha256"))
