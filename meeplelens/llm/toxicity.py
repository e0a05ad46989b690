"""Toxicity of texts: a small recurrent network over all overlapping windows.

Each word enters as the mean of learned vectors of its letter pairs plus, if it
tells the classes apart, a vector of its own.  Gated recurrent units read every window forwards and
backwards, attention weighs their states, and the most toxic window decides.
The network is trained in numpy on a bounded sample of labelled texts; scoring
runs wherever the texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.llm.text_bytes import LOWER, WHITE_SPACE, SubstringHashes, owner, pieces, runs, text_bytes

WINDOW, STRIDE = 64, 32
UNITS, WIDTH = 8, 8
PAIR_BITS = 12
SAMPLE_PER_CLASS = 1500
SAMPLE_CHARS = 30_000
MIN_TEXTS, MIN_ERRORS = 5, 4.0
STEPS, BATCH, RATE, DECAY = 120, 128, 0.02, {"pairs": 30.0}
HELD_OUT_FOLDS = 5
TOXIC_FROM = 0.5

_SIGNS = np.zeros(256, bool)
_SIGNS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True

Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Words:
    """The words of some texts: distinct ones with their word and letter-pair places, and windows over them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        data = LOWER[data]
        letter = ~WHITE_SPACE[data] & ~_SIGNS[data]
        starts, ends = runs(letter, bounds)
        self.hashes, first, self.word = np.unique(SubstringHashes(data).between(starts, ends), return_index=True,
                                             return_inverse=True)
        # Letter pairs of a word include the one with the sign after it.
        length = (ends - starts)[first]
        self.pair_ends = np.cumsum(length)
        at = np.arange(self.pair_ends[-1] if len(length) else 0) + np.repeat(starts[first] - self.pair_ends + length, length)
        follows = np.where(at + 1 < np.repeat(ends[first], length), data[np.minimum(at + 1, len(data) - 1)], 0)
        self.pairs = ((data[at].astype(np.int64) * 263 + follows) * 40503 >> 4) % (1 << PAIR_BITS)
        self.length = length
        # Windows begin at every STRIDE-th word until one reaches the text's end.
        n_words = np.bincount(owner(starts, bounds), minlength=len(bounds) - 1)
        windows = np.maximum(1, -(-(n_words - WINDOW) // STRIDE) + 1) * (n_words > 0)
        self.text = np.repeat(np.arange(len(n_words)), windows)
        nth = np.arange(len(self.text)) - (np.cumsum(windows) - windows)[self.text]
        self.start = (np.cumsum(n_words) - n_words)[self.text] + nth * STRIDE
        self.size = np.minimum(WINDOW, n_words[self.text] - nth * STRIDE)

    def places(self, known: np.ndarray) -> np.ndarray:
        """Where the distinct words stand in a sorted vocabulary; unknown ones share the place after its end."""
        at = np.searchsorted(known, self.hashes)
        return np.where(np.append(known, np.uint64(0))[at] == self.hashes, at, len(known))

    def inputs(self, p: Params) -> np.ndarray:
        """Input vectors of the distinct words."""
        if not len(self.hashes):
            return np.zeros((0, WIDTH), np.float32)
        return p["words"][self.places(p["known"])] + np.add.reduceat(p["pairs"][self.pairs], self.pair_ends - self.length) / self.length[:, None]


def _scatter(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` by index."""
    return np.stack([np.bincount(index, column, n) for column in values.T], 1)


def new_params(known: np.ndarray, seed: int = 0) -> Params:
    """Random weights for a vocabulary of word hashes."""
    rng = np.random.default_rng(seed)
    shapes = {"words": (len(known) + 1, WIDTH), "pairs": (1 << PAIR_BITS, WIDTH), "in_f": (WIDTH, 3 * UNITS),
              "in_b": (WIDTH, 3 * UNITS), "own_f": (UNITS, 3 * UNITS), "own_b": (UNITS, 3 * UNITS),
              "bias_f": (3 * UNITS,), "bias_b": (3 * UNITS,), "look": (2 * UNITS,), "out": (2 * UNITS,), "level": (1,)}
    scale = {"words": 0.1, "pairs": 0.01, "bias_f": 0, "bias_b": 0, "level": 0}
    p = {k: (rng.standard_normal(s) * scale.get(k, 0.4)).astype(np.float32) for k, s in shapes.items()}
    p["words"][-1] = 0
    return p | {"known": known}


def _read(gates: np.ndarray, index: np.ndarray, live: np.ndarray, own: np.ndarray, order: range, keep: list | None):
    """States after each word in ``order``; places beyond a window's end change nothing."""
    h = np.zeros((len(index), UNITS), np.float32)
    states = np.zeros((WINDOW, len(index), UNITS), np.float32)
    for t in order:
        x, u = gates[index[:, t]], h @ own
        rz = _sigmoid(x[:, :2 * UNITS] + u[:, :2 * UNITS])
        r, z = rz[:, :UNITS], rz[:, UNITS:]
        new = np.tanh(x[:, 2 * UNITS:] + r * u[:, 2 * UNITS:])
        if keep is not None:
            keep.append((t, h, r, z, new, u[:, 2 * UNITS:]))
        h = h + live[:, t, None] * (1 - z) * (new - h)
        states[t] = h
    return states


def forward(p: Params, words: Words, chosen: np.ndarray, vectors: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Log-odds of toxicity of the chosen windows."""
    step = np.arange(WINDOW)
    live = (step < words.size[chosen, None]).astype(np.float32)
    index = words.word[np.minimum(words.start[chosen, None] + step, len(words.word) - 1)]
    caches = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
    both = np.concatenate([
        _read(vectors @ p[f"in_{d}"] + p[f"bias_{d}"], index, live, p[f"own_{d}"], order, caches[d])
        for d, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1)))], 2)
    focus = (both @ p["look"]).T + (live - 1) * 1e4
    focus = np.exp(focus - focus.max(1, keepdims=True))
    focus /= focus.sum(1, keepdims=True)
    pooled = np.einsum("bt,tbu->bu", focus, both)
    if keep is not None:
        keep.update(live=live, index=index, caches=caches, both=both, focus=focus, pooled=pooled)
    return pooled @ p["out"] + p["level"]


def gradients(p: Params, words: Words, chosen: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> Params:
    """Gradients of the mean log-loss of the chosen windows."""
    k: dict = {}
    odds = forward(p, words, chosen, vectors, k)
    error = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
    g = {name: np.zeros_like(v) for name, v in p.items() if name != "known"}
    g["out"], g["level"] = k["pooled"].T @ error, error.sum(keepdims=True)
    d_pooled = error[:, None] * p["out"]
    d_focus = np.einsum("bu,tbu->bt", d_pooled, k["both"])
    d_look = k["focus"] * (d_focus - (k["focus"] * d_focus).sum(1, keepdims=True))
    g["look"] = np.einsum("bt,tbu->u", d_look, k["both"])
    d_both = k["focus"].T[:, :, None] * d_pooled + d_look.T[:, :, None] * p["look"]
    d_vectors = np.zeros_like(vectors)
    for d, half in (("f", slice(0, UNITS)), ("b", slice(UNITS, None))):
        own, dh = p[f"own_{d}"], np.zeros((len(chosen), UNITS), np.float32)
        d_steps = np.zeros((WINDOW, len(chosen), 3 * UNITS), np.float32)
        for t, h, r, z, new, u in reversed(k["caches"][d]):
            dh = dh + d_both[t, :, half]
            live = k["live"][:, t, None]
            d_new = dh * live * (1 - z) * (1 - new * new)
            d_z = -dh * live * (new - h) * z * (1 - z)
            d_r = d_new * u * r * (1 - r)
            d_u = np.concatenate([d_r, d_z, d_new * r], 1)
            g[f"own_{d}"] += h.T @ d_u
            d_steps[t] = np.concatenate([d_r, d_z, d_new], 1)
            dh = dh * (1 - live * (1 - z)) + d_u @ own.T
        d_gates = _scatter(k["index"].T.ravel(), d_steps.reshape(-1, 3 * UNITS), len(vectors))
        g[f"in_{d}"], g[f"bias_{d}"] = vectors.T @ d_gates, d_gates.sum(0)
        d_vectors += d_gates @ p[f"in_{d}"].T
    g["words"] = _scatter(words.places(p["known"]), d_vectors, len(p["words"]))
    g["words"][-1] = 0
    g["pairs"] = _scatter(words.pairs, np.repeat(d_vectors / words.length[:, None], words.length, 0), len(p["pairs"]))
    return g


def telling_words(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Hashes of the words that one class uses in clearly more texts than the other, ascending."""
    words = [Words(*text_bytes(pa.array([text]))).hashes for text in texts]
    known, index = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_inverse=True)
    toxic = np.repeat(labels, np.array([len(w) for w in words], int))
    n = np.bincount(labels, minlength=2)
    share = np.stack([np.bincount(index[toxic == k], minlength=len(known)) / max(1, n[k]) for k in (0, 1)])
    both = (share * n[:, None]).sum(0) / n.sum()
    error = np.sqrt(both * (1 - both) * (1 / np.maximum(n, 1)).sum()) + 1e-9
    return known[(np.abs(share[1] - share[0]) > MIN_ERRORS * error) & (both * n.sum() >= MIN_TEXTS)]


def train(texts: list[str], labels: np.ndarray, share: float, steps: int = STEPS, seed: int = 0) -> Params:
    """Fit the network by Adam; of each text, the window that looks most toxic so far is trained on.

    Both classes are drawn equally often; ``share`` is the true share of toxic
    texts, to which the result is corrected.  Every drawn text is learned,
    however unlikely it looks: it may be of a rare kind, such as another language.
    """
    p = new_params(telling_words(texts, labels), seed)
    rng = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    if min(map(len, groups)) == 0:
        p["out"][:] = 0
        p["level"][:] = 5 if len(groups[1]) else -5
        return p
    for step in range(1, steps + 1):
        batch = np.concatenate([rng.choice(group, BATCH // 2) for group in groups])
        words = Words(*text_bytes(pa.array([texts[i] for i in batch])))
        if not len(words.text):
            continue
        vectors = words.inputs(p).astype(np.float32)
        odds = forward(p, words, np.arange(len(words.text)), vectors)
        order = np.lexsort((-odds, words.text))
        chosen = order[np.unique(words.text[order], return_index=True)[1]]
        truth = labels[batch][words.text[chosen]]
        g = gradients(p, words, chosen, vectors, truth)
        rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
        for name in g:
            value = p[name]
            value *= 1 - rate * DECAY.get(name, 0.1)
            first[name] += 0.1 * (g[name] - first[name])
            second[name] += 0.01 * (g[name] ** 2 - second[name])
            value -= rate * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)
    p["level"] += np.log(share / (1 - share))
    return p


def score_bytes(p: Params, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of toxicity of every text: that of its most toxic window; without words, 0."""
    words = Words(data, bounds)
    odds = np.full(len(bounds) - 1, -np.inf)
    if len(words.text):
        found = forward(p, words, np.arange(len(words.text)), words.inputs(p).astype(np.float32))
        np.maximum.at(odds, words.text, found)
    return _sigmoid(np.clip(odds, -40, 40))


def training_ids(docs: DataFrame, labels: DataFrame, toxic: int, per_class: int) -> DataFrame:
    """The labelled documents of one class to learn from: doc_id and toxic, without their texts."""
    short = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id")
    return labels.where(F.col("toxic") == toxic).join(short, "doc_id").select("doc_id", "toxic").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(per_class)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Params:
    """Train on at most ``per_class`` texts of each class of ``labels(doc_id, toxic)``.

    They are those of up to ``SAMPLE_CHARS`` characters whose ids have the
    smallest hashes, so the same texts are chosen each time.  Only the chosen
    texts leave their place.
    """
    counts = {r["toxic"]: r["count"] for r in labels.where("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    ids = [tuple(r) for k in (0, 1) for r in training_ids(docs, labels, k, per_class).collect()]
    chosen = docs.sparkSession.createDataFrame([(*row, k) for k, row in enumerate(ids)], "doc_id long, toxic int, place int")
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").groupBy(
        "place", "toxic").agg(F.min("text").alias("text")).orderBy("place").collect()
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows], int), share)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` with a network trained on ``labels(doc_id, toxic)``.

    Columns: doc_id, held_out, score (0 to 1, higher is more toxic) and
    predicted (1 from a score of ``TOXIC_FROM``).  Texts without words, null
    ones included, score 0; repeated rows score alike.  Held-out documents
    take no part in training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    model = docs.sparkSession.sparkContext.broadcast(
        fit(docs.select("doc_id", "text"), labels.select("doc_id", "toxic").where(~held_out)))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_bytes(model.value, data, bounds))],
                                             ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/labels.parquet"))
