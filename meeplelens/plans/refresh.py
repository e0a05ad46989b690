"""A complete refresh of the ranking: request pages, ask again for bad ones, land, parse and report gaps.

The run goes in steps of a bounded number of pages.  A step stores its
requests, lands every response, checks it, stores the games of good pages and,
last, notes the outcome in a ledger.  A run that stops goes on from there: what
has landed is not requested again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.batches import BatchTable
from meeplelens.functions.pages import with_body_reason
from meeplelens.session import checkpoint_root, step_done
from meeplelens.sinks import write_table
from meeplelens.sources.pages import scan_games

PAGES_A_STEP = 100_000

# Takes requests (crawl_id, skip, attempt) and returns crawl_id, skip, url, http_status, fetched_at and body
# of each response; a request without a response is not repeated.
Fetch = Callable[[DataFrame], DataFrame]

LEDGER = ("crawl_id long, skip long, attempt long, answered boolean, http_status int, complete boolean, n_games long")


def page_outcomes(ledger: DataFrame) -> DataFrame:
    """Per crawl and page offset: responses so far, whether one was well formed, its games, and the last status."""
    return ledger.groupBy("crawl_id", "skip").agg(
        F.count_if("answered").alias("attempts"),
        F.coalesce(F.bool_or("complete"), F.lit(False)).alias("complete"),
        F.max_by("http_status", F.when(F.col("answered"), F.col("attempt"))).alias("last_status"),
        F.max("n_games").alias("n_games"),
        F.bool_and("answered").alias("answers"),
    )


def open_requests(wanted: DataFrame, ledger: DataFrame, max_attempts: int | None = None) -> DataFrame:
    """What to request next of ``wanted(crawl_id, skip)``: pages without a well-formed response that may still get one."""
    tried = page_outcomes(ledger)
    again = ~F.col("complete") & F.col("answers")
    if max_attempts is not None:
        again &= F.col("attempts") < max_attempts
    return wanted.select("crawl_id", "skip").distinct().join(tried, ["crawl_id", "skip"], "left").where(
        F.col("attempts").isNull() | again
    ).select("crawl_id", "skip", (F.coalesce("attempts", F.lit(0)) + 1).alias("attempt"))


def _stored(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``folder``, made first if an earlier run has not finished it."""
    if not step_done(spark, folder):
        write_table(make(), folder)
    return spark.read.parquet(folder)


def refresh_catalog(wanted: DataFrame, fetch: Fetch, folder: str, max_attempts: int | None = None,
                    pages_a_step: int = PAGES_A_STEP) -> DataFrame:
    """Bring all pages of ``wanted(crawl_id, skip)`` below ``folder`` and return the outcome of each.

    ``pages`` holds every response in the form of the landed pages table,
    failed ones included; ``checks`` whether each is well formed; ``games``
    the parsed games of well-formed pages; ``incomplete`` the pages that have
    none.  Run it again with the same folder to resume, or to add pages.

    Columns: crawl_id, skip, attempts, complete, last_status and n_games (null
    if not complete).
    """
    spark = wanted.sparkSession
    checkpoint_root(spark)
    wanted = wanted.select("crawl_id", "skip").distinct().checkpoint()
    ledger = BatchTable(spark, os.path.join(folder, "ledger"))
    parts = ledger.parts()
    step = parts[-1][1] + 1 if parts else 0
    while True:
        so_far = ledger.read(schema=LEDGER)
        listed = os.path.join(folder, "requests", f"step={step}")
        if not step_done(spark, listed):
            missing = open_requests(wanted, so_far, max_attempts).checkpoint()
            if missing.isEmpty():
                break
        requests = _stored(spark, listed, lambda: missing.orderBy("attempt", "crawl_id", "skip").limit(pages_a_step))
        landed = _stored(spark, os.path.join(folder, "pages", f"step={step}"), lambda: fetch(requests).join(
            requests, ["crawl_id", "skip"]).select(
                F.xxhash64("crawl_id", "skip", "attempt").alias("page_id"), "crawl_id", "skip", "url", "http_status",
                "fetched_at", F.current_timestamp().alias("landed_at"), "body"))
        checks = _stored(spark, os.path.join(folder, "checks", f"step={step}"), lambda: with_body_reason(
            landed, games_count="n_games").select(
                "page_id", "crawl_id", "skip", "http_status", F.col("reason").isNull().alias("complete"),
                F.col("n_games").cast("long").alias("n_games"), F.lit(True).alias("answered")))
        # At most ``pages_a_step`` ids, so the bodies stay where they are.
        good = F.broadcast(checks.where("complete").select("page_id"))
        _stored(spark, os.path.join(folder, "games", f"step={step}"), lambda: scan_games(
            landed.join(good, "page_id", "left_semi"), extra=("crawl_id", "page_id", "game_id")))
        ledger.write(requests.join(checks, ["crawl_id", "skip"], "left").select(
            "crawl_id", "skip", "attempt", F.coalesce("answered", F.lit(False)).alias("answered"), "http_status",
            F.coalesce("complete", F.lit(False)).alias("complete"), "n_games"), step)
        step += 1
    outcomes = page_outcomes(so_far).drop("answers")
    write_table(outcomes.where(~F.col("complete")), os.path.join(folder, "incomplete"))
    return outcomes


def landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All responses that a refresh has landed, as the page jobs read them."""
    return spark.read.parquet(os.path.join(folder, "pages")).drop("step")


def listed_games(spark: SparkSession, folder: str) -> DataFrame:
    """The stored games of all well-formed pages of a refresh."""
    return spark.read.parquet(os.path.join(folder, "games")).drop("step")
