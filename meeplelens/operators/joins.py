"""Joins against small dimensions.

No broadcast hint is forced on data-derived sides: Spark broadcasts a side
whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` when
planning, and adaptive execution re-checks the measured size at run time.
Beyond the threshold the join falls back to a shuffle join, so a dimension
that grows never overloads executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meeplelens.sources.dictionary import resolved_name

def resolve_mechanics(entries: DataFrame, dim: DataFrame, id_col: str = "mechanic_id",
                      out: str = "mechanics") -> DataFrame:
    """Add the dictionary name of ``id_col`` (exact match) or 'UNKNOWN'.

    ``dim`` is the one-name-per-id dimension; a left join keeps every entry,
    so the row count never changes.  The dictionary is a few kilobytes and is
    broadcast by the size threshold.
    """
    d = dim.select(F.col("mechanic_id").alias("_dim_id"), F.col("name").alias("_dim_name"))
    return (
        entries.join(d, entries[id_col] == d["_dim_id"], "left")
        .withColumn(out, resolved_name(F.col("_dim_name")))
        .drop("_dim_id", "_dim_name")
    )
