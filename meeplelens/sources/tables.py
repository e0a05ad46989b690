"""Locating and reading the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder the
caller passes in.  Reading goes through ``spark.read.parquet`` so column
pruning and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CATALOG_PAGES = "catalog_pages"
GAME_RECORDS = "game_records"
MECHANIC_DEFS = "mechanic_defs"
MAKERS = "makers"
GAME_CREDITS = "game_credits"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_PAGES)


def game_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GAME_RECORDS)


def mechanic_defs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MECHANIC_DEFS)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files, in the order they land.

    The schema is taken from the stored table, never inferred per file.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(tables_dir)


def stream_folder(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """Read every Parquet file landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
