"""Runs of repeated words against brute force, and texts without the repeats."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

from meeplelens.llm.periodic_runs import collapse_repeats, summarise

DOCS = "doc_id long, text string, runs string, n_words string, start string"


def brute_runs(words):
    n, out = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(24, 3 * q):
                stretch = words[i:j + q]
                if not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                    out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_runs(words)
    kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
    return runs, " ".join(kept)


def texts():
    rng = random.Random(3)
    out = [None, "", " \t\n", "one", "a " * 23, "a " * 24, "\n\na b é " * 12, "x y z " * 7 + "x y" + " é" * 30]
    for _ in range(150):
        words = []
        while rng.random() < 0.85:
            base = [rng.choice("abcdeé") * rng.randint(1, 2) for _ in range(rng.randint(1, 30))]
            words += (base * rng.randint(1, 9))[:rng.randint(1, 200)]
        out.append("".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words))
    return out


def test_runs_and_kept_words_match_brute_force(spark):
    rows = [*enumerate(texts()), (5, "a " * 24), (None, "b " * 30)]
    found = collapse_repeats(spark.createDataFrame([(i, t, "", "", "") for i, t in rows], DOCS)).repartition(3)
    by_id = {}
    for r in found.collect():
        by_id.setdefault(r["doc_id"], []).append(([tuple(x) for x in r["runs"]], r["text"]))
    for i, text in rows:
        assert by_id[i] == [expected(text)] * (2 if i == 5 else 1)
    sums = {r["doc_id"]: r for r in summarise(found).collect()}
    for i, text in rows:
        runs, kept = expected(text)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        r = sums[i]
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), *best)
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert r["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_long_periodic_text_and_empty_table(spark):
    rng = random.Random(4)
    base = " ".join(str(rng.randint(0, 10**6)) for _ in range(50_000))
    docs = spark.createDataFrame([(1, f"start {base} {base} {base} end"), (2, "na " * 1_000_000)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in collapse_repeats(docs).collect()}
    assert [tuple(x) for x in rows[1]["runs"]] == [(1, 150_000, 50_000)] and rows[1]["text"] == f"start {base} end"
    assert [tuple(x) for x in rows[2]["runs"]] == [(0, 1_000_000, 1)] and rows[2]["text"] == "na"
    assert summarise(collapse_repeats(docs.limit(0))).count() == 0
