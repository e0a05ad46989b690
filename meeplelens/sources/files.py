"""Readers for catalog data kept as JSON files instead of tables.

* A folder of landed page files, one response body per file, named by the
  offset range it holds (``0_to_100``, ``100_to_200``, ...).
* A mechanics document ``{"mechanics": [{"id": ..., "name": ..., "url": ...}]}``.

Both produce the same columns as the stored tables, so every job runs on
either.  Files are read whole (no line splitting), so a body is checked
exactly as it was received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MECHANICS_DOCUMENT = T.StructType(
    [
        T.StructField(
            "mechanics",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("url", T.StringType()),
                    ]
                )
            ),
        )
    ]
)


def pages_from_files(spark: SparkSession, folder: str, crawl_id: int = 0) -> DataFrame:
    """Landed pages from a folder of response files, with the page table's columns.

    ``skip`` comes from the leading number of the file name, ``url`` is the
    file's path, ``fetched_at`` and ``landed_at`` its modification time, and
    ``page_id`` a hash of the path.  Status is unknown for files and set to 200.
    """
    raw = spark.read.text(folder, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    return raw.select(
        F.xxhash64("url").alias("page_id"),
        F.lit(crawl_id).cast("long").alias("crawl_id"),
        F.regexp_extract("file_name", r"^(\d+)", 1).cast("long").alias("skip"),
        "url",
        F.lit(200).alias("http_status"),
        F.col("modified").alias("fetched_at"),
        F.col("modified").alias("landed_at"),
        "body",
    )


def mechanics_from_document(spark: SparkSession, path: str) -> DataFrame:
    """The mechanics dictionary from a JSON document, as ``mechanic_defs`` rows."""
    doc = spark.read.text(path, wholetext=True).select(
        F.from_json("value", MECHANICS_DOCUMENT).alias("d")
    )
    return doc.select(F.inline("d.mechanics")).select(
        F.col("id").alias("mechanic_id"), "name", "url"
    )
