"""Fetching every offset page of a paged search service in parallel.

The manifest of page URLs is a DataFrame; tasks fetch their share of it with
a timeout and bounded retries, so concurrency is the number of partitions.
Responses are landed unparsed with offset, URL, status and time, to be read
back by the page jobs.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED = T.StructType(
    [
        T.StructField("skip", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def page_manifest(spark: SparkSession, url_template: str, n_pages: int, page_size: int = 100) -> DataFrame:
    """One row per page offset: ``skip`` and the URL, ``url_template`` holding ``%d`` for the offset."""
    skip = (F.col("id") * page_size).alias("skip")
    return spark.range(n_pages).select(skip).select("skip", F.format_string(url_template, "skip").alias("url"))


def _fetch_one(url: str, timeout: float, retries: int) -> tuple[int | None, str | None]:
    status, body = None, None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                body = resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            status, body = None, None
            last_error = err
        if status is not None and status < 500 and status != 429:
            return status, body
        if attempt < retries:
            time.sleep(min(30.0, 0.5 * 2**attempt))
    if status is None:
        raise RuntimeError(f"fetching {url} failed after {retries + 1} attempts: {last_error}")
    return status, body


def _fetch_batches(timeout: float, retries: int):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for skip, url in zip(batch["skip"], batch["url"]):
                status, body = _fetch_one(url, timeout, retries)
                rows.append((int(skip), url, status, datetime.now(timezone.utc), body))
            yield pd.DataFrame(rows, columns=[f.name for f in FETCHED.fields])

    return fetch


def fetch_pages(manifest: DataFrame, parallelism: int = 8, timeout: float = 30.0, retries: int = 3) -> DataFrame:
    """Fetch every manifest URL; ``parallelism`` bounds concurrent requests.

    Server errors are retried with backoff; a page that still fails lands
    with its status and body, and an unreachable one fails the task (and so
    the job) after the retries.
    """
    return manifest.repartition(parallelism).mapInPandas(_fetch_batches(timeout, retries), FETCHED)


def page_service(url_template: str, parallelism: int = 8, timeout: float = 30.0):
    """A fetch function for refresh runs that asks a live service, ``url_template`` holding ``%d`` for the offset.

    Each request is made once, as the run itself repeats failed ones.  An
    unreachable page lands with status 0 and no body.
    """
    schema = T.StructType([T.StructField("crawl_id", T.LongType()), *FETCHED.fields])

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for crawl_id, skip in zip(batch["crawl_id"], batch["skip"]):
                url = url_template % skip
                try:
                    status, body = _fetch_one(url, timeout, retries=0)
                except RuntimeError:
                    status, body = 0, None
                rows.append((int(crawl_id), int(skip), url, status, datetime.now(timezone.utc), body))
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    return lambda requests: requests.repartition(parallelism).mapInPandas(ask, schema)


def land_fetched(fetched: DataFrame, path: str, crawl_id: int) -> None:
    """Append fetched pages, unparsed, to the landed pages table, where the page jobs read them.

    A fetch gets its ``page_id`` from a hash of crawl, offset and time.
    """
    (
        fetched.withColumn("crawl_id", F.lit(crawl_id).cast("long"))
        .select(F.xxhash64("crawl_id", "skip", "fetched_at").alias("page_id"), "crawl_id", "skip", "url", "http_status",
                "fetched_at", F.current_timestamp().alias("landed_at"), "body")
        .write.mode("append")
        .parquet(path)
    )
