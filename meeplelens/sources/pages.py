"""Landed catalog pages: validation, the current snapshot and game parsing.

``catalog_pages`` holds one row per landed fetch of a result page, copies of
a fetch included.  The snapshot keeps, per page offset (``skip``), the newest
well-formed fetch - what overwriting one file per page would leave - and the
scan turns its bodies into one typed row per listed game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meeplelens.functions.pages import mechanic_ids, page_document, with_body_reason

GAME_FIELDS = (
    "name",
    "rank",
    "min_players",
    "max_players",
    "min_playtime",
    "max_playtime",
    "price",
    "year_published",
    "average_user_rating",
)


def checked_pages(pages: DataFrame) -> DataFrame:
    """Every landed row with ``reason`` (null when the body is well formed)."""
    return with_body_reason(pages)


def newest_good_fetch(pages: DataFrame, keys=("skip",)) -> DataFrame:
    """Per key, the newest well-formed fetch and how many fetches the key had.

    The newest is the latest ``fetched_at``, ties to the larger ``page_id``.
    Copies of one fetch count once.  One aggregation: partial aggregates
    absorb a key with very many fetches before the shuffle.
    """
    cols = dict.fromkeys([*keys, "page_id", "crawl_id", "fetched_at", "body"])
    return newest_good_from_checked(checked_pages(pages.select(*cols)), keys)


def newest_good_from_checked(checked: DataFrame, keys=("skip",)) -> DataFrame:
    """``newest_good_fetch`` over rows that already carry the body check."""
    good = F.when(
        F.col("reason").isNull(), F.struct("fetched_at", "page_id", "crawl_id", "body")
    )
    return (
        checked.groupBy(*keys)
        .agg(F.count_distinct("page_id").alias("n_fetches"), F.max(good).alias("best"))
        .where(F.col("best").isNotNull())
        .select(
            *keys,
            F.col("best.page_id").alias("page_id"),
            *([] if "crawl_id" in keys else [F.col("best.crawl_id").alias("crawl_id")]),
            F.col("best.fetched_at").alias("fetched_at"),
            F.col("best.body").alias("body"),
            "n_fetches",
        )
    )


def snapshot_from_checked(checked: DataFrame) -> DataFrame:
    return newest_good_from_checked(checked, ("skip",)).select(
        "skip", "page_id", "crawl_id", "fetched_at", "body", "n_fetches"
    )


def landed_snapshot(pages: DataFrame) -> DataFrame:
    """The current copy of each result page (one row per skip)."""
    return newest_good_fetch(pages, ("skip",)).select(
        "skip", "page_id", "crawl_id", "fetched_at", "body", "n_fetches"
    )


def skips_without_good_fetch(pages: DataFrame) -> DataFrame:
    """Page offsets none of whose fetches is well formed; they are not in the snapshot."""
    return missing_from_checked(checked_pages(pages.select("skip", "page_id", "body")))


def missing_from_checked(checked: DataFrame) -> DataFrame:
    return (
        checked.groupBy("skip")
        .agg(
            F.count_distinct("page_id").alias("n_fetches"),
            F.count_if(F.col("reason").isNull()).alias("n_good"),
        )
        .where(F.col("n_good") == 0)
        .select("skip", "n_fetches")
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Landed rows whose body cannot yield games, with the reason."""
    return quarantined_from_checked(
        checked_pages(pages.select("page_id", "crawl_id", "skip", "http_status", "fetched_at", "body"))
    )


def quarantined_from_checked(checked: DataFrame) -> DataFrame:
    return (
        checked.where(F.col("reason").isNotNull())
        .select("page_id", "crawl_id", "skip", "http_status", "fetched_at", "reason")
        .dropDuplicates(["page_id"])
    )


def scan_games(snapshot: DataFrame, extra=()) -> DataFrame:
    """One row per element of each body's games array, typed by the page schema.

    ``position`` is the 0-based index in the array; a null element gives a row
    of nulls.  ``extra`` names snapshot columns to carry along; the element's
    ``id`` is available as ``game_id`` when listed there.
    """
    carry = [c for c in extra if c != "game_id"]
    exploded = snapshot.select(
        "skip", *carry, F.posexplode(page_document("body").getField("games")).alias("position", "g")
    )
    cols = [F.col("skip"), *[F.col(c) for c in carry], F.col("position").cast("int").alias("position")]
    if "game_id" in extra:
        cols.append(F.col("g.id").alias("game_id"))
    cols += [F.col(f"g.{f}").alias(f) for f in GAME_FIELDS]
    cols.append(mechanic_ids(F.col("g.mechanics")).alias("mechanic_ids"))
    return exploded.select(*cols)
