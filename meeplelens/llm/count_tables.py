"""Large tables of counts, added up over all tasks.

A table has a fixed size whatever the corpus holds, so the driver can gather
it and send it to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK = 1 << 13


def blocks(table: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Number and bytes of each block of a table of counts (a multiple of 8192 entries) that isn't empty."""
    parts = [(k, part.tobytes()) for k, part in enumerate(table.astype(np.int64).reshape(-1, _BLOCK)) if part.any()]
    return pa.array([k for k, _ in parts], pa.int64()), pa.array([part for _, part in parts], pa.binary())


def add_up(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of the tables of ``size`` entries whose blocks are the rows of ``parts(block, counts)``."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(part.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         ["block", "counts"])

    table = np.zeros((size // _BLOCK, _BLOCK), np.int64)
    for row in parts.select("block", "counts").repartition("block").mapInArrow(merge, "block long, counts binary").toLocalIterator():
        table[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return table.ravel()
