"""The per-game record feed: landing, validation and the current catalog.

``game_records`` holds one row per observation of a game, redelivered copies
included, in arrival order.  The current catalog keeps per game the newest
observation by ``polled_at`` (ties to the larger ``record_id``), so a late,
older record never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meeplelens.functions.columns import clean_name, parse_price, utc_day
from meeplelens.functions.pages import mechanic_ids
from meeplelens.session import path_exists
from meeplelens.sinks import write_by_day

RECORD_COLUMNS = (
    "record_id", "game_id", "polled_at", "received_at", "source", "name", "rank",
    "min_players", "max_players", "min_playtime", "max_playtime", "price", "msrp",
    "year_published", "average_user_rating", "num_user_ratings", "mechanics", "description",
)

CATALOG_COLUMNS = (
    "game_id", "record_id", "polled_at", "name", "rank", "min_players", "max_players",
    "min_playtime", "max_playtime", "price", "price_value", "year_published",
    "average_user_rating", "num_user_ratings", "mechanic_ids", "n_records",
)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record_id (copies are identical, so any copy will do)."""
    return records.dropDuplicates(["record_id"])


def landed_records(records: DataFrame) -> DataFrame:
    """Distinct records with ``day``, the UTC date of ``polled_at``."""
    return distinct_records(records).select(*RECORD_COLUMNS, utc_day("polled_at").alias("day"))


def land_records(records: DataFrame, path: str) -> DataFrame:
    """Append records not yet landed at ``path``, partitioned by day; return the new ones.

    Copies inside the batch collapse, and record_ids already stored are
    skipped with an anti-join, so rerunning a batch or landing overlapping
    batches in any order adds nothing twice.
    """
    spark = records.sparkSession
    new = landed_records(records)
    if path_exists(spark, path):
        # Copies of a record share polled_at, so only the stored days this
        # batch touches can hold them; the day filter prunes the partitions.
        days = [r[0] for r in new.select("day").distinct().collect()]
        stored = spark.read.parquet(path).where(F.col("day").isin(days)).select("day", "record_id")
        new = new.join(stored, ["day", "record_id"], "left_anti")
    new = new.checkpoint()
    write_by_day(new, path, "record_id", mode="append")
    return new


VALIDATION_RULES = (
    "players_order", "playtime_order", "rating_range", "price_unparsable",
    "rank_range", "missing_name", "received_before_poll",
)


def _rule_checks() -> list[tuple[str, Column]]:
    r = F.col("average_user_rating")
    return [
        ("players_order", F.col("min_players") > F.col("max_players")),
        ("playtime_order", F.col("min_playtime") > F.col("max_playtime")),
        ("rating_range", F.isnan(r) | (r < 0) | (r > 5)),
        ("price_unparsable", F.col("price").isNotNull() & parse_price("price").isNull()),
        ("rank_range", F.col("rank") < 1),
        ("missing_name", F.col("name").isNull() | F.col("name").rlike(r"^(?U)\s*$")),
        ("received_before_poll", F.col("received_at") < F.col("polled_at")),
    ]


def failing_records(records: DataFrame) -> DataFrame:
    """Distinct records that break a sanity rule, whole, with the ``rules`` they break.

    The rules are evaluated row by row and only failing rows are
    deduplicated, so the full feed is never shuffled.
    """
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in _rule_checks()]),
        lambda x: x.isNotNull(),
    )
    return records.withColumn("rules", broken).where(F.size("rules") > 0).dropDuplicates(["record_id"])


def rule_violations(records: DataFrame) -> DataFrame:
    """One row per record and broken sanity rule; clean records give none."""
    return failing_records(records).select("record_id", "game_id", F.explode("rules").alias("rule"))


_WINNER_FIELDS = (
    "polled_at", "record_id", "name", "rank", "min_players", "max_players", "min_playtime",
    "max_playtime", "price", "year_published", "average_user_rating", "num_user_ratings",
)

# Raw record column each catalog column is derived from.
_SOURCE = {
    "record_id": "record_id", "polled_at": "polled_at", "name": "name", "rank": "rank",
    "min_players": "min_players", "max_players": "max_players", "min_playtime": "min_playtime",
    "max_playtime": "max_playtime", "price": "price", "price_value": "price",
    "year_published": "year_published", "average_user_rating": "average_user_rating",
    "num_user_ratings": "num_user_ratings", "mechanic_ids": "mechanics",
}


def winner_struct(mechanics: Column, raw: tuple[str, ...] = _WINNER_FIELDS) -> Column:
    fields = [F.col(c) for c in ("polled_at", "record_id")]
    fields += [F.col(c) for c in raw if c not in ("polled_at", "record_id", "mechanics")]
    if "mechanics" in raw or raw is _WINNER_FIELDS:
        fields.append(mechanics.alias("mechanic_ids"))
    return F.struct(*fields)


def catalog_value(column: str, record: str = "w") -> Column:
    """A catalog column as cleaned from the winning record in struct ``record``."""
    raw = F.col(f"{record}.{'price' if column == 'price_value' else column}")
    if column == "name":
        return clean_name(raw)
    if column == "price_value":
        return parse_price(raw)
    if column == "year_published":
        return F.when(raw != 0, raw)
    return raw


def finish_catalog(latest: DataFrame, columns: tuple[str, ...] = CATALOG_COLUMNS) -> DataFrame:
    own = {"game_id": F.col("game_id"), "n_records": F.col("n_records").cast("long") if "n_records" in columns else None}
    return latest.select(*[(own[c] if c in own else catalog_value(c)).alias(c) for c in columns])


def current_catalog(records: DataFrame, fields=None, once: bool = False) -> DataFrame:
    """One current row per game: the newest observation, cleaned.

    A single aggregation keyed by game_id: the winner is the struct maximum
    of (polled_at, record_id, ...), and the record count is a distinct count.
    Both combine partially before the shuffle, so the closely watched game
    with a large share of all rows costs one partial row per partition.
    ``fields`` limits the output to the catalog columns a job needs; only
    their source columns are read, and the distinct count runs only when
    ``n_records`` is asked for.  Landed records, which are there ``once`` each,
    are counted plainly; telling copies apart would shuffle every record.
    """
    columns = CATALOG_COLUMNS if fields is None else tuple(
        c for c in CATALOG_COLUMNS if c == "game_id" or c in fields
    )
    raw = tuple(dict.fromkeys(["polled_at", "record_id", *[_SOURCE[c] for c in columns if c in _SOURCE]]))
    aggs = [F.max(winner_struct(mechanic_ids("mechanics"), raw)).alias("w")]
    if "n_records" in columns:
        aggs.append((F.count if once else F.count_distinct)("record_id").alias("n_records"))
    latest = records.groupBy("game_id").agg(*aggs)
    return finish_catalog(latest, columns)


def merge_catalog(current: DataFrame | None, new_records: DataFrame) -> DataFrame:
    """Merge records not seen before into a stored current catalog.

    ``new_records`` must hold only records absent from earlier merges (the
    output of ``land_records``); then merging batches in any order gives the
    same table as one pass over all records.  A stored row changes only when
    a newer record arrives; its record count grows by the new records.
    """
    fresh = current_catalog(new_records)
    if current is None:
        return fresh
    return combined_catalog(current.select(*CATALOG_COLUMNS).unionByName(fresh.select(*CATALOG_COLUMNS)))


def combined_catalog(parts: DataFrame) -> DataFrame:
    """One catalog from the rows of several, each built from records of its own."""
    fields = [c for c in CATALOG_COLUMNS if c not in ("game_id", "n_records")]
    order_first = ["polled_at", "record_id"] + [c for c in fields if c not in ("polled_at", "record_id")]
    merged = parts.groupBy("game_id").agg(
        F.max(F.struct(*order_first)).alias("w"), F.sum("n_records").alias("n_records")
    )
    return merged.select("game_id", *[F.col(f"w.{c}").alias(c) for c in fields], F.col("n_records").cast("long")).select(
        *CATALOG_COLUMNS
    )


def merge_catalog_table(new_records: DataFrame, batch_id: int, root: str, buckets: int = 64) -> None:
    """Merge records not seen before into the stored catalog at ``root``.

    Only the hash buckets holding the batch's games are read and rewritten
    (as version ``batch_id``), so a merge costs what its batch touches, not
    the whole catalog.  Feed it the output of ``land_records`` so no record
    is merged twice; rerunning a finished ``batch_id`` changes nothing.
    """
    from meeplelens import sinks

    spark = new_records.sparkSession
    fresh_keys = new_records.select("game_id").distinct()
    touched = [r[0] for r in fresh_keys.select(sinks.bucket_of(["game_id"], buckets)).distinct().collect()]
    schema = current_catalog(new_records.limit(0)).schema
    stored = sinks.read_buckets(spark, root, schema, only=touched).join(fresh_keys, "game_id", "left_semi")
    changed = merge_catalog(stored, new_records).persist()
    sinks.upsert_buckets(changed, batch_id, root, ["game_id"], buckets)
    changed.unpersist()
