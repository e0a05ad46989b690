"""The mechanics dictionary (dimension of mechanic ids and names)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def mechanics_dimension(defs: DataFrame) -> DataFrame:
    """One name per mechanic id, failing on an id listed with two names.

    Ids and names are kept exactly (case, spaces, punctuation).  Identical
    repeated rows collapse; differing urls alone are fine.  The conflict check
    is a lazy ``raise_error``, so the job fails when the rows are computed.
    """
    per_id = defs.groupBy("mechanic_id").agg(
        F.min("name").alias("lo"), F.max("name").alias("hi")
    )
    conflict = F.concat(
        F.lit("mechanic id "), F.col("mechanic_id"), F.lit(" has conflicting names")
    )
    return per_id.select(
        "mechanic_id",
        F.when(F.col("lo") != F.col("hi"), F.raise_error(conflict))
        .otherwise(F.col("lo"))
        .cast("string")
        .alias("name"),
    )


def resolved_name(name: Column) -> Column:
    """The dictionary name after a left join, or 'UNKNOWN' on a miss."""
    return F.coalesce(name, F.lit(UNKNOWN))
