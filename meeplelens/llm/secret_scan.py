"""Secrets in texts: known patterns, and tokens that look random.

Patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings.  Other long tokens are tested for randomness: the
alphabet of their encoding must be used evenly, without runs and without
correlation between neighbours.  Tokens that fail are structured text; the
rest are reported as random.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.llm.text_bytes import owner, pieces, runs

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(
    rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX, MIN_RANDOM = 6, 20, 24, 20
MAX_PADDING = 6
FALSE_DISCOVERY_RATE = 0.01

_DIGITS, _LOWER, _UPPER = b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENCODINGS = {  # alphabet in order of value, and the groups of signs that must all occur
    "hex": (_DIGITS + _LOWER[:6], (_DIGITS, _LOWER)),
    "HEX": (_DIGITS + _UPPER[:6], (_DIGITS, _UPPER)),
    "base32": (_UPPER + b"234567", (_DIGITS, _UPPER)),
    "base36": (_DIGITS + _LOWER, (_DIGITS, _LOWER)),
    "base64": (_UPPER + _LOWER + _DIGITS + b"+/", (_DIGITS, _LOWER, _UPPER)),
    "base64url": (_UPPER + _LOWER + _DIGITS + b"-_", (_DIGITS, _LOWER, _UPPER)),
}


def _members(signs: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(signs)] = True
    return table


_HEX = _members(_DIGITS + _LOWER[:6])
_TOKEN = _members(_DIGITS + _LOWER + _UPPER + b"+/_-")


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: bytes) -> float | None:
    """Probability that a random string of the token's encoding looks at least as uneven.

    None if the token fits no encoding, as plain words and numbers do.
    """
    body, used = token.rstrip(b"="), set(token.rstrip(b"="))
    fitting = [a for a, groups in _ENCODINGS.values() if used <= set(a) and all(used & set(g) for g in groups)]
    if not fitting:
        return None
    alphabet = min(fitting, key=len)
    values = np.array([alphabet.index(x) for x in body], float)
    n, size = len(values), len(alphabet)
    cells = min(size, max(2, n // 5))
    cell = (values * cells // size).astype(int)
    expected = n * np.bincount(np.arange(size) * cells // size, minlength=cells) / size
    chi = float(((np.bincount(cell, minlength=cells) - expected) ** 2 / expected).sum()) / (cells - 1)
    spread = 2 / (9 * (cells - 1))
    even = math.erfc((chi ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread)) / 2
    high = values >= size / 2
    p_high = np.ceil(size / 2) / size
    turns, chance = int((high[1:] != high[:-1]).sum()), 2 * p_high * (1 - p_high)
    run = _two_sided((turns - (n - 1) * chance) / math.sqrt((n - 1) * chance * (1 - chance)))
    centred = values - (size - 1) / 2
    serial = _two_sided(float(centred[1:] @ centred[:-1]) / ((size * size - 1) / 12 * math.sqrt(n - 1)))
    joint = -sum(math.log(max(p, 1e-300)) for p in (even, run, serial))
    return math.exp(-joint) * (1 + joint + joint * joint / 2)


def random_tokens(tokens: list[bytes], rate: float = FALSE_DISCOVERY_RATE) -> list[bool]:
    """Which tokens of one text pass as random.

    Random strings are the null hypothesis; the step-up procedure of Benjamini
    and Hochberg finds the structured ones at the given false-discovery rate.
    Tests of long tokens notice slight unevenness and those of short ones
    hardly any, so each p-value counts in proportion to its token's length.
    """
    chances = [randomness(t) for t in tokens]
    tested = sorted((p * len(t) / MIN_RANDOM, i) for i, (t, p) in enumerate(zip(tokens, chances, strict=True))
                    if p is not None)
    last = max((k for k, (p, _) in enumerate(tested, 1) if p <= rate * k / len(tested)), default=0)
    passed = {i for _, i in tested[last:]}
    return [i in passed for i in range(len(tokens))]


def text_secrets(text: bytes, hex_runs: list[tuple[int, int]],
                 token_runs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` of one text in bytes, in order; ``kind`` is an index of ``KINDS``."""
    found = [(a, 2, b) for a, b in hex_runs]
    if b"=" in text or b":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found.sort()
    starts, reach = [x for x, _, _ in found], [0, *accumulate((y for _, _, y in found), max)]
    new = [(a, b) for a, b in token_runs if reach[bisect_left(starts, b)] <= a]  # those that no span touches
    if new:
        found += [(a, 3, b) for (a, b), yes in zip(new, random_tokens([text[a:b] for a, b in new]), strict=True) if yes]
    return sorted(found)


def _token_bytes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which bytes belong to tokens: ``=`` does only as padding at a token's end, not between a name and its value."""
    token = _TOKEN[data]
    starts, ends = runs(data == ord("="), bounds)
    goes_on = np.append(token, False)[ends] & ~np.isin(ends, bounds)
    padding = (ends - starts <= MAX_PADDING) & ~goes_on
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[padding]] += 1
    change[ends[padding]] -= 1  # where the padding of one text meets that of the next, both count
    return token | (np.cumsum(change[:-1], dtype=np.int8) > 0)


def _runs_by_text(mask: np.ndarray, bounds: np.ndarray, least: int) -> dict[int, list[tuple[int, int]]]:
    starts, ends = runs(mask, bounds)
    keep = ends - starts >= least
    starts, ends = starts[keep], ends[keep]
    texts = owner(starts, bounds)
    out: dict[int, list[tuple[int, int]]] = {}
    for t, a, b in zip(texts.tolist(), (starts - bounds[texts]).tolist(), (ends - bounds[texts]).tolist(), strict=True):
        out.setdefault(t, []).append((a, b))
    return out


def scan(docs: DataFrame) -> DataFrame:
    """Find secrets in every row of ``docs(doc_id, text)``; a null text counts as empty.

    Columns: doc_id, n_assign, n_access, n_hex, n_random, base (spans of the
    first three kinds) and spans (all), as ``kind:start:end`` in characters,
    end exclusive, by start and then kind, joined by commas.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in pieces(batches):
            hexes = _runs_by_text(_HEX[data], bounds, MIN_HEX)
            tokens = _runs_by_text(_token_bytes(data, bounds), bounds, MIN_RANDOM)
            counts, base, spans = np.zeros((4, batch.num_rows), np.int64), [], []
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                found = text_secrets(data[a:b].tobytes(), hexes.get(i, []), tokens.get(i, []))
                if found:  # bytes that continue a character don't count
                    chars = np.concatenate([[0], np.cumsum((data[a:b] & 0xC0) != 0x80)])
                    found = [(int(chars[x]), k, int(chars[y])) for x, k, y in found]
                for _, k, _ in found:
                    counts[k, i] += 1
                named = [(k, f"{KINDS[k]}:{x}:{y}") for x, k, y in found]
                base.append(",".join(s for k, s in named if k < 3))
                spans.append(",".join(s for _, s in named))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts), pa.array(base, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base string, spans string"
    )


def mask(docs: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span that ``scan`` finds in ``text`` replaced; other columns and null texts stay."""
    at = docs.columns.index("text")

    def hide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in pieces(batches):
            hexes = _runs_by_text(_HEX[data], bounds, MIN_HEX)
            tokens = _runs_by_text(_token_bytes(data, bounds), bounds, MIN_RANDOM)
            texts = []
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                text, out, done = data[a:b].tobytes(), [], 0
                for x, _, y in text_secrets(text, hexes.get(i, []), tokens.get(i, [])):
                    if x >= done:
                        out += [text[done:x], replacement.encode()]
                    done = max(done, y)
                texts.append(b"".join([*out, text[done:]]).decode() if batch.column(at)[i].is_valid else None)
            columns = batch.columns
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(hide, docs.schema)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of all documents, with a checksum of the spans that patterns found."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_random"
    )
