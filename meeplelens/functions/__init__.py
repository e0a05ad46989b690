"""Column expressions shared by the jobs: JSON body checks, number parsing,
name cleaning and small numeric helpers."""

from meeplelens.functions.columns import (
    clean_name,
    fold_name,
    is_finite,
    midpoint,
    parse_price,
    utc_day,
)
from meeplelens.functions.pages import body_reason, page_document
