"""Order-dependent operators that stay balanced when one key holds most rows.

A window partitioned by a key sends every row of that key to one task.  These
operators instead range-partition on (key, order), so a hot key is spread over
many tasks in sorted runs, compute within each partition, and fix up partition
boundaries from small per-partition summaries:

* ``with_previous`` - the previous row's values within a key (a skew-safe lag);
* ``with_positions`` - 1-based positions of rows within a key in a global
  order, with optional weights (prefix sums), giving exact ranks and
  nearest-rank quantiles.

The range layout is checkpointed, which fixes each row's partition and cuts
the lineage, so a lost executor recomputes from the stored layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PID = "_pid"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_layout(df: DataFrame, sort_cols: list[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``sort_cols`` and record each row's partition id."""
    from meeplelens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    laid = df.repartitionByRange(_partitions(df, partitions), *sort_cols).withColumn(
        PID, F.spark_partition_id()
    )
    return laid.checkpoint(eager=True)


def _join_carry(rows: DataFrame, carried: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_carry``, the value that a key takes over from other partitions, to the key's rows.

    In a range layout only a partition's first key can go on from an earlier
    partition, and only its last key into a later one.  So at most one row for
    each partition carries something, however many rows and keys there are, and
    the rows stay where they are.
    """
    return _join_on_partition_keys(rows, F.broadcast(carried.where(F.col("_carry").isNotNull())), keys)


def _join_on_partition_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on the partition id and ``keys``, treating null keys as equal."""
    renamed = right.select(
        F.col(PID).alias("_r_pid"),
        *[F.col(k).alias(f"_r_{i}") for i, k in enumerate(keys)],
        *[c for c in right.columns if c != PID and c not in keys],
    )
    cond = [F.col(PID) == F.col("_r_pid")] + [
        F.col(k).eqNullSafe(F.col(f"_r_{i}")) for i, k in enumerate(keys)
    ]
    joined = left.join(renamed, cond, "left")
    return joined.drop("_r_pid", *[f"_r_{i}" for i in range(len(keys))])


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def layout(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """Range layout of ``df`` on (keys, order) that several steps below can share."""
    return range_layout(df, [*map(F.col, keys), *_order_cols(order)], partitions)


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the previous row of the same key.

    Rows are ordered by ``order`` (which should make the order total); the
    first row of each key gets nulls.
    """
    return previous_on_layout(layout(df, keys, order, partitions), keys, order, values, prefix).drop(PID)


def previous_on_layout(laid: DataFrame, keys: list[str], order: list[str], values: list[str],
                       prefix: str = "prev_") -> DataFrame:
    """``with_previous`` over rows already laid out by ``layout``; keeps the partition id."""
    local_w = Window.partitionBy(PID, *keys).orderBy(*_order_cols(order))
    out = laid
    for v in values:
        out = out.withColumn(prefix + v, F.lag(v).over(local_w))
    out = out.withColumn("_first_in_part", F.row_number().over(local_w) == 1)

    # Last row of each key in each partition, and the one of the nearest
    # earlier partition holding the key.  One row per (partition, key).
    last = laid.groupBy(PID, *keys).agg(
        F.max(F.struct(*_order_struct_fields(order), *[F.col(v).alias(v) for v in values])).alias("_last")
    )
    carry_w = Window.partitionBy(*keys).orderBy(PID)
    boundary = last.select(PID, *keys, F.lag("_last").over(carry_w).alias("_carry"))
    out = _join_carry(out, boundary, keys)
    for v in values:
        out = out.withColumn(
            prefix + v,
            F.when(F.col("_first_in_part"), F.col(f"_carry.{v}")).otherwise(F.col(prefix + v)),
        )
    return out.drop("_first_in_part", "_carry")


def next_on_layout(laid: DataFrame, keys: list[str], order: list[str], values: list[str],
                   prefix: str = "next_") -> DataFrame:
    """Values of the next row of the same key, over rows laid out by ``layout``.

    The mirror of ``previous_on_layout``: the last row of a key in a
    partition takes the first row of the nearest later partition holding it.
    """
    local_w = Window.partitionBy(PID, *keys).orderBy(*_order_cols(order))
    out = laid
    for v in values:
        out = out.withColumn(prefix + v, F.lead(v).over(local_w))
    out = out.withColumn("_last_in_part", F.lead(F.lit(True)).over(local_w).isNull())
    first = laid.groupBy(PID, *keys).agg(
        F.min(F.struct(*_order_struct_fields(order), *[F.col(v).alias(v) for v in values])).alias("_first")
    )
    carry_w = Window.partitionBy(*keys).orderBy(PID)
    boundary = first.select(PID, *keys, F.lead("_first").over(carry_w).alias("_carry"))
    out = _join_carry(out, boundary, keys)
    for v in values:
        out = out.withColumn(
            prefix + v,
            F.when(F.col("_last_in_part"), F.col(f"_carry.{v}")).otherwise(F.col(prefix + v)),
        )
    return out.drop("_last_in_part", "_carry")


def _order_struct_fields(order: list[str]) -> list[Column]:
    return [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]


def with_positions(df: DataFrame, keys: list[str], order: list[str], weight: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Add ``first_pos`` and ``last_pos``: 1-based positions within the key.

    Each row occupies ``weight`` consecutive positions (1 when no weight is
    given), so with one row per distinct value and its count as weight the
    positions are exact ranks with ties: rank of the value ranges over
    [first_pos, last_pos].
    """
    w = F.col(weight) if weight else F.lit(1)
    base = df.withColumn("_w", w.cast("long"))
    laid = range_layout(base, [*map(F.col, keys), *_order_cols(order)], partitions)
    local_w = (
        Window.partitionBy(PID, *keys)
        .orderBy(*_order_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = laid.withColumn("_cum", F.sum("_w").over(local_w))
    totals = laid.groupBy(PID, *keys).agg(F.sum("_w").alias("_part_total"))
    before_w = Window.partitionBy(*keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(PID, *keys, F.coalesce(F.sum("_part_total").over(before_w), F.lit(0)).alias("_offset"))
    return (
        _join_on_partition_keys(local, offsets, keys)
        .withColumn("last_pos", F.col("_offset") + F.col("_cum"))
        .withColumn("first_pos", F.col("last_pos") - F.col("_w") + 1)
        .drop("_w", "_cum", "_offset", PID)
    )


def with_last_seen(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row within its key.

    A forward fill in ``order`` that carries values across partition
    boundaries from small per-partition summaries.
    """
    return last_seen_on_layout(layout(df, keys, order, partitions), keys, order, value, out).drop(PID)


def last_seen_on_layout(laid: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """``with_last_seen`` over rows already laid out by ``layout``; keeps the partition id."""
    local_w = (
        Window.partitionBy(PID, *keys)
        .orderBy(*_order_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = laid.withColumn(out, F.last(value, ignorenulls=True).over(local_w))
    # Every partition holding the key needs the carry, also those without a value.
    seen = F.when(F.col(value).isNotNull(), F.struct(*_order_struct_fields(order), F.col(value).alias("v")))
    summary = laid.groupBy(PID, *keys).agg(F.max(seen).alias("_lastv"))
    before_w = Window.partitionBy(*keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    spans = summary.select(PID, *keys, F.last("_lastv.v", ignorenulls=True).over(before_w).alias("_carry"))
    return (
        _join_carry(local, spans, keys)
        .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
        .drop("_carry")
    )
