"""Byte-level BPE against the library on whole texts, and back to bytes."""

from __future__ import annotations

import hashlib
import os

from meeplelens.llm import byte_codec

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
DOCS = "doc_id long, text string, ids string, bytes string, n_tokens string"

TEXTS = [None, "", " ", "\n\n  \t", "It's we'll they'VE 'd''s", "a1b22 c333½4", "漢字仮名、交じり文。" * 30, "no" * 500,
         "x" + " " * 700 + "y", "<|endoftext|> é é 🎲🎲\x00", "line one's end\r\n\r\nline 2 " * 40]


def test_ids_equal_those_of_whole_texts_and_decode_to_the_same_bytes(spark):
    encoding, _ = byte_codec.load(RANKS)
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate([*TEXTS, TEXTS[5]])] + [(None, "x", "", "", "")], DOCS)
    for size in (1, 7, byte_codec.PART_CHARS):
        encoded = byte_codec.encode_texts(docs, RANKS, size)
        rows = {r["doc_id"]: r["ids"] for r in encoded.collect()}
        back = {r["doc_id"]: r["bytes"] for r in byte_codec.decode_texts(encoded, RANKS).collect()}
        sums = {r["doc_id"]: r[1:] for r in byte_codec.checksums(encoded, RANKS).collect()}
        for i, text in [*enumerate(TEXTS), (None, "x")]:
            ids = encoding.encode_ordinary(text or "")
            assert rows[i] == ids
            assert bytes(back[i]) == (text or "").encode()
            assert sums[i] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                               hashlib.sha256((text or "").encode()).hexdigest())


def test_ids_may_cut_characters_and_be_missing(spark):
    encoded = spark.createDataFrame([(1, [byte_codec.load(RANKS)[0].encode_ordinary("🎲")[0]]), (2, None), (3, [])],
                                    "doc_id long, ids array<int>")
    back = {r["doc_id"]: r["bytes"] for r in byte_codec.decode_texts(encoded, RANKS).collect()}
    assert "🎲".encode().startswith(bytes(back[1])) and back[2] is None and bytes(back[3]) == b""


def test_long_text_and_empty_table(spark):
    text = ("Ein langer Text, 'tis 2 long ones. " * 150_000)[:5_000_000]
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = byte_codec.checksums(byte_codec.encode_texts(docs, RANKS), RANKS).first()
    ids = byte_codec.load(RANKS)[0].encode_ordinary(text)
    assert row["n_tokens"] == len(ids) and row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert byte_codec.encode_texts(docs.limit(0), RANKS).count() == 0
