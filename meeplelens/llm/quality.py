"""Text quality by regularised quadratic discriminant analysis.

Each text is summed up by a few statistics of its characters, words and
lines.  Both classes get a mean and a covariance, shrunk towards its diagonal,
from sums that Spark adds up over all labelled rows; a text's score comes from
the difference of the two Gaussian log-densities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.llm.text_bytes import SubstringHashes, owner, pieces, runs, words
from meeplelens.session import checkpoint_root

HELD_OUT_FOLDS = 5
GOOD_FROM = 0.3
SHRINKAGE = 0.05

_KINDS = np.full(256, 7)  # letters outside ASCII
_KINDS[:128] = 6  # other ASCII signs
_KINDS[list(b"abcdefghijklmnopqrstuvwxyz")] = 0
_KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
_KINDS[list(b"0123456789")] = 2
_KINDS[list(b" ")] = 3
_KINDS[list(b"\n\r\t")] = 4
_KINDS[list(b".,;:'\"?-()")] = 5
_USUAL_SHARE = (0.77, 0.02, 0.01, 0.15, 0.01, 0.025, 0.005, 0.01)  # of each kind, in prose
N_STATISTICS = 13


def _share(part: np.ndarray, whole: np.ndarray, usual: float, weight: float) -> np.ndarray:
    """Log-odds of a share, which are closer to a Gaussian than the share.

    ``weight`` units with the ``usual`` share are added, so that short texts
    aren't taken for extreme ones.
    """
    return np.log((part + weight * usual) / (whole - part + weight * (1 - usual)))


def _distinct(values: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """How many different values each text has."""
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    return np.bincount(texts[first], minlength=n)


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``N_STATISTICS`` transformed statistics for each text."""
    n, size = len(bounds) - 1, np.diff(bounds)
    kinds = np.bincount(np.repeat(np.arange(n) * 8, size) + _KINDS[data], minlength=8 * n).reshape(n, 8)
    hashes, texts, _ = words(data, bounds)
    n_words = np.bincount(texts, minlength=n)
    starts, ends = runs(data != 10, bounds)
    lines = owner(starts, bounds)
    n_lines = np.bincount(lines, minlength=n)
    columns = [np.log1p(size), *(_share(kinds[:, k], size, usual, 60) for k, usual in enumerate(_USUAL_SHARE)),
               np.log((size - kinds[:, 3] - kinds[:, 4] + 50) / (n_words + 10)),
               _share(_distinct(hashes, texts, n), n_words, 0.8, 10),
               _share(_distinct(SubstringHashes(data).between(starts, ends), lines, n), n_lines, 0.9, 5),
               np.log((n_words + 20) / (n_lines + 2))]
    return np.stack(columns, 1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (array of double) of every row of ``docs``; a null text counts as empty."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in pieces(batches):
            rows = text_statistics(data, bounds)
            stats = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, N_STATISTICS, dtype=np.int32), rows.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), stats], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Means and inverse Cholesky factors of both classes, and the log-odds of the good one."""

    means: np.ndarray
    whiteners: np.ndarray
    offset: float
    slope: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of statistics."""
        bad, good = (((stats - m) @ w.T) ** 2 for m, w in zip(self.means, self.whiteners, strict=True))
        odds = self.offset + self.slope * 0.5 * (bad.sum(1) - good.sum(1))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on rows of ``stats`` and ``label`` (0 or 1), all of them.

    The driver receives one row of sums per class.  The density difference is
    divided by the number of statistics' square root, since correlated
    statistics make a Gaussian too sure of itself.  A class without rows takes
    the other's place, so that all texts then score the same.
    """
    d = N_STATISTICS

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            stats = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            for k in (0, 1):
                x = stats[label == k]
                sums[k] += np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])
        yield pa.RecordBatch.from_pydict({"label": [0, 1], "sums": sums.tolist()})

    parts = labelled.where(F.col("label").isin(0, 1)).select("stats", F.col("label").cast("long")).mapInArrow(
        add_up, "label long, sums array<double>"
    )
    total = parts.groupBy("label").agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(1 + d + d * d)))
    sums = {row["label"]: np.array(row[1:], float) for row in total.collect()}
    found = {k: s for k, s in sums.items() if s[0] > 0}
    if not found:
        return QualityModel(np.zeros((2, d)), np.zeros((2, d, d)), 0.0, 0.0)
    means, whiteners, log_scale, counts = [], [], [], []
    for k in (0, 1):
        s = found.get(k, next(iter(found.values())))
        mean = s[1:d + 1] / s[0]
        cov = s[d + 1:].reshape(d, d) / s[0] - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-3 * np.eye(d)
        factor = np.linalg.cholesky(cov)
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
        log_scale.append(np.log(np.diag(factor)).sum())
        counts.append(s[0])
    slope = 1 / np.sqrt(d)
    offset = np.log(counts[1] / counts[0]) + slope * (log_scale[0] - log_scale[1])
    return QualityModel(np.array(means), np.array(whiteners), float(offset), float(slope))


def apply_model(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``document_statistics``."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(judge, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with a model fitted on ``labels(doc_id, quality)``.

    Columns: doc_id, held_out, score (0 to 1, higher is better), predicted
    (1 from a score of ``GOOD_FROM``).  Repeated rows score alike, an empty or
    null text gets the score of its statistics, and rows without an id are
    scored but never held out.  Held-out documents take no part in training.
    """
    checkpoint_root(docs.sparkSession)
    stats = document_statistics(docs).checkpoint()
    known = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out())
    model = fit(stats.join(known, "doc_id"))
    return apply_model(stats, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/labels.parquet"))
