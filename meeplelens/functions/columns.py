"""Scalar column helpers.

Everything here is a built-in Spark expression except the two name helpers,
which need Unicode normalization and full case folding that Spark SQL does not
offer; they run as Arrow-batched pandas UDFs on (ideally distinct) names.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers; ship them by value so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A finite decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(price) -> Column:
    """Price text trimmed and read as a finite decimal number, else null.

    Empty text, words such as 'n/a', 'NaN' and infinities give null; '34.9'
    and '34.90' give the same value.
    """
    t = F.trim(_col(price))
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(v) != F.lit(float("inf"))), v)


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, finite double."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c) -> Column:
    c = _col(c)
    return F.when(is_finite(c), c)


def midpoint(lo="min_playtime", hi="max_playtime") -> Column:
    """Midpoint of a playing-time range as a double; 30 and 45 give 37.5."""
    return (_col(lo) + _col(hi)) / F.lit(2.0)


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def _clean_text(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split())


@F.pandas_udf(T.StringType())
def _clean_name_udf(names: pd.Series) -> pd.Series:
    return names.map(_clean_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def _fold_name_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda s: _clean_text(s).casefold(), na_action="ignore")


def clean_name(name) -> Column:
    """Title in Unicode NFC, trimmed, with white-space runs made one space; case kept."""
    return _clean_name_udf(_col(name))


def fold_name(name) -> Column:
    """Cleaned title with full Unicode case folding, for case-blind comparison."""
    return _fold_name_udf(_col(name))
