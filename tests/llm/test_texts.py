"""Corpus jobs on small texts, against brute force and with odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from meeplelens.llm import (
    decontamination,
    license_scan,
    lm_scoring,
    piece_codec,
    quality,
    secret_scan,
    shingle_join,
    suffix_dedup,
    toxicity,
)
from tests.conftest import data_root

DOCS = "doc_id long, text string, score double, label int, row long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["an", "er", "tho", "lis", "ké", "um"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def table(spark, rows):
    """Documents with extra columns named like those that the jobs make."""
    return spark.createDataFrame([(i, t, 0.5, 1, 7) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd_rows():
    base = prose(1, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    return [(1, base), (2, base.upper().replace("É", "é")), (3, near), (4, None), (5, ""), (6, "   \n\t "), (7, "one"),
            (8, "ONE"), (9, prose(2, 3000)), (10, base[100:500] + prose(3, 50)), (11, "ab" * 400), (12, base),
            (12, base), (None, base), (13, "\x00 nul and 漢字 𝔘"), (14, prose(4, 90) + " " + base)]


def test_repeated_strings_match_brute_force(spark, odd_rows, monkeypatch):
    length = 50
    texts = [(i, (t or "").encode()) for i, t in odd_rows]
    uses = collections.Counter(b[k:k + length] for _, b in texts for k in range(len(b) - length + 1))
    expected = []
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if uses[b[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        expected.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    for split in (10_000, 1):
        monkeypatch.setattr(suffix_dedup, "SPLIT_REGIONS", split)
        found = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in suffix_dedup.find_repeats(table(spark, odd_rows), length).collect()]
        assert sorted(found, key=key) == sorted(expected, key=key)


def test_near_copies_match_brute_force(spark, odd_rows):
    rows = [(i, t) for i, t in odd_rows if i is not None]
    rows += [(100 + k, " ".join(w if (j + k) % 97 else "x" for j, w in enumerate(prose(5, 150).split()))) for k in range(12)]
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_copies(table(spark, rows)).collect()}
    assert found == {i: (len(s), first[i]) for i, s in sets.items()}


def test_secrets_keep_pattern_spans_and_add_random_tokens(spark):
    # These credentials are made up for the test.
    key = "wJalrXUtnFEMIK7MDENGbPxRfiCYzq83Rv0LkTs2"
    rows = [(1, 'é password = "hunter22" and Token:abc'), (2, "AKIA" + "Z7" * 8 + " " + "0f" * 12), (3, f"see {key} here"),
            (4, None), (5, "Donaudampfschifffahrtsgesellschaft AAAAAAAAAAaaaaaaaaaa1111111111")]
    found = {r["doc_id"]: r for r in secret_scan.scan(table(spark, rows)).collect()}
    assert found[1]["base"] == "assign:2:22"
    assert found[2]["base"] == "access:0:20,hex:21:45"
    assert found[3]["spans"] == f"random:4:{4 + len(key)}"
    assert found[4]["spans"] == found[5]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask(table(spark, rows)).collect()}
    assert masked[3] == "see [SECRET] here" and masked[4] is None


def test_benchmark_passages_survive_replaced_words(spark):
    item = prose(6, 30)
    words = item.split()
    changed = " ".join("other" if k % 9 == 4 else w for k, w in enumerate(words))
    docs = table(spark, [(1, prose(7, 40) + " " + item.upper().replace("É", "é") + " end"), (2, changed), (3, prose(8, 200)),
                         (4, None), (5, ""), (None, item), (6, " ".join(words[::-1]))])
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["equal"] for r in decontamination.find_passages(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (None, 1)}
    assert found[1, 1] == 1.0 and 0.8 <= found[2, 1] < 1
    assert decontamination.find_passages(docs.limit(0), benchmark).count() == 0


def test_license_likeness_matches_pair_counts(spark):
    rows = [(1, "x\nReleased under the MIT License!!"), (2, "Released under an MIT License"), (3, None), (4, ""),
            (5, "licensed, under the apache license version 2.0 \n" * 2), (6, "a license for all of us")]
    found = sorted((r["doc_id"], r["line"], r["license"], round(r["likeness"], 3)) for r in license_scan.scan(table(spark, rows)).collect())
    assert found == [(1, 1, "MIT", 1.0), (5, 0, "Apache-2.0", 1.0), (5, 1, "Apache-2.0", 1.0)]


def test_language_model_prefers_texts_like_the_target(spark):
    rows = [(i, prose(i, 200)) for i in range(20)] + [(100 + i, "zu der und mit ein auf " * 30) for i in range(20)]
    rows += [(200, None), (201, ""), (100, "zu der und")]
    target = spark.createDataFrame([(i,) for i in range(100, 110)] + [(None,)], "doc_id long")
    found = lm_scoring.score_texts(table(spark, rows), target).toPandas()
    assert len(found) == len(rows)
    like, unlike = found[found.doc_id.between(110, 119)].score, found[found.doc_id < 20].score
    assert like.max() < 0 < unlike.min()
    assert (found[found.doc_id >= 200].score == 0).all()


def test_language_model_counts_every_word_and_pair_by_itself(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 2000)
    rows = [(i, " ".join([prose(i, 60), *(f"w{i}x{k}" for k in range(40))])) for i in range(30)]
    chosen = set(range(10))
    counts = [collections.Counter(), collections.Counter()]
    for i, text in rows:
        words = text.split()
        for c in counts[i not in chosen:]:
            c.update([*words, *zip([None, *words], words, strict=False)])
    totals = [sum(n for k, n in c.items() if isinstance(k, str)) for c in counts]
    distinct = sum(isinstance(k, str) for k in counts[1])

    def loss(c, total, before, word):
        seen = 20 if before is None else c.get(before, 0)
        alone = (c.get(word, 0) + 1) / (total + distinct)
        return -math.log((min(c.get((before, word), 0), seen) + 20 * alone) / (seen + 20))

    target = spark.createDataFrame([(i,) for i in chosen], "doc_id long")
    found = {r["doc_id"]: (r["target_loss"], r["background_loss"]) for r in lm_scoring.score_texts(table(spark, rows), target).collect()}
    for i, text in rows:
        words = text.split()
        near, total = counts[0], totals[0]
        if i in chosen:  # scored by the others alone
            near, total = near - collections.Counter([*words, *zip([None, *words], words, strict=False)]), total - len(words)
        far = {k: n * total / totals[1] for k, n in counts[1].items()}
        expected = [sum(loss(c, total, a, b) for a, b in zip([None, *words], words, strict=False)) / len(words) for c in (near, far)]
        assert found[i] == pytest.approx(expected)


def test_a_text_scores_alike_in_the_target_and_outside(spark):
    rows = [(i, prose(i, 80)) for i in range(12)]
    scores = []
    for chosen in (range(6), range(1, 6)):
        target = spark.createDataFrame([(i,) for i in chosen], "doc_id long")
        scores.append({r["doc_id"]: r["score"] for r in lm_scoring.score_texts(table(spark, rows), target).collect()}[0])
    assert scores[0] == pytest.approx(scores[1])


def test_pieces_equal_the_library_in_chunks_and_decode(spark, odd_rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(i, t) for i, t in enumerate(dict.fromkeys(t for _, t in odd_rows))]
    for chunk in (150, 1 << 20):
        encoded = piece_codec.encode_texts(table(spark, rows), path, chunk)
        assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: library.encode(t or "") for i, t in rows}
    texts = {r["doc_id"]: r["text"] for r in piece_codec.decode_texts(encoded, path).collect()}
    assert texts == {i: t or "" for i, t in rows}


@pytest.mark.parametrize("job, label, least", [(quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.9)])
def test_classifiers_on_held_out_documents(spark, small_dir, job, label, least):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    found = job(spark, small_dir).join(labels, "doc_id").where("held_out").toPandas()
    assert found.score.between(0, 1).all()
    assert (found.predicted == found[label]).mean() >= least


def test_toxic_texts_are_found_in_every_language(spark):
    folder = os.path.join(data_root(), "sf0.1")
    known = spark.read.parquet(f"{folder}/labels.parquet").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    found = toxicity.document_toxicity(spark, folder).join(known, "doc_id").where("held_out").toPandas()
    recall = found[found.toxic == 1].groupby("lang").predicted.mean()
    assert set(recall.index) == {"de", "en", "es", "fr"} and recall.min() >= 0.75, recall
    assert (found.predicted == found.toxic).mean() >= 0.97


def test_classifiers_with_odd_rows_and_no_labels(spark, odd_rows):
    docs = table(spark, odd_rows)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (quality.score_quality(docs, none), toxicity.score_toxicity(docs, none)):
        rows = found.collect()
        assert len(rows) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in rows)


def test_counted_names_take_less_room_than_their_hashes():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 64, 100_000, dtype=np.uint64))
    bounds = np.array([0, 1, 40_000, len(keys)])
    stored = pa.chunked_array([lm_scoring._binary(lm_scoring._steps(keys, bounds), bounds)])
    assert (np.concatenate([np.cumsum(x) for x in lm_scoring._each(stored, np.uint64)]) == keys).all()
    assert len(pa.compress(b"".join(stored.to_pylist()), "lz4", asbytes=True)) < 0.85 * keys.nbytes
