"""Byte-level BPE: texts to token ids of a rank file, and ids back to bytes.

The tiktoken library does the merging.  Long texts are handed to it in parts,
cut where the split pattern always begins a new match, so the ids are those of
the whole text while memory follows the size of a part.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.llm.text_bytes import joined, pieces

# The public split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1 << 20

# No match goes on from a visible character to white space, or from a letter to a digit or mark.
_SAFE = re.compile("(?<=\\S)(?=[ \t\n\r])|(?<=[A-Za-zぁ-ゖァ-ヺ一-鿿가-힣])(?=[!-@、。，])")


@lru_cache(1)
def load(path: str) -> tuple[tiktoken.Encoding, pa.Array]:
    """The encoding of a rank file and the bytes of its tokens by id, read once in each Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    entries: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        entries[rank] = token
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, pa.array(entries, pa.large_binary())


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe place after every ``size`` characters; without one, it stays whole."""
    start = 0
    while len(text) - start > size:
        place = _SAFE.search(text, start + size)
        if place is None:
            break
        yield text[start:place.start()]
        start = place.start()
    yield text[start:]


def encode_texts(docs: DataFrame, ranks: str, part_chars: int = PART_CHARS) -> DataFrame:
    """doc_id and token ids of every row of ``docs(doc_id, text)``, by the rank file at path ``ranks``.

    Null and empty texts have no ids; special tokens are ordinary text;
    repeated rows are encoded each time.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _ = load(ranks)
        for batch, _, _ in pieces(batches):
            ids = [[np.array(encoding.encode_ordinary(part), np.int32) for part in parts(text or "", part_chars)]
                   for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(sum(map(len, found)) for found in ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate([part for found in ids for part in found]))],
                ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id and the bytes of every row of ``encoded(doc_id, ids)``; null ids give null.

    Bytes, not text: a list of ids may begin or end inside a character.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, entries = load(ranks)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), joined(entries, batch.column(1)).cast(pa.binary())],
                                             ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, bytes binary")


def checksums(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the comma-joined ids and of the decoded bytes of ``encoded(doc_id, ids)``.

    Ids must not be null.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, entries = load(ranks)
        numbers = pa.array([b"%d," % i for i in range(len(entries))], pa.large_binary())
        for batch in batches:
            ids = batch.column(1)
            listed = [hashlib.sha256(memoryview(x.as_buffer())[:-1]).hexdigest() for x in joined(numbers, ids)]
            decoded = [hashlib.sha256(x.as_buffer()).hexdigest() for x in joined(entries, ids)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids.value_lengths().cast(pa.int64()), pa.array(listed, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and checksums of all documents, encoded and decoded again.

    The folder of tokenizer files defaults to ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return checksums(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks), ranks)
