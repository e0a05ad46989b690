"""Jobs over landed catalog pages and the mechanics dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.operators.tables import game_mechanic_rows
from meeplelens.sources import dictionary, pages, tables


def landed_page_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest well-formed fetch per page offset, with the offset's fetch count."""
    return pages.landed_snapshot(tables.catalog_pages(spark, tables_dir))


def page_body_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages whose body cannot yield games, with the first failing reason."""
    return pages.quarantined_pages(tables.catalog_pages(spark, tables_dir))


def page_games_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per game listed on the snapshot pages."""
    return pages.scan_games(landed_page_snapshot(spark, tables_dir))


def mechanics_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per mechanic id; the job fails on an id with two names."""
    return dictionary.mechanics_dimension(tables.mechanic_defs(spark, tables_dir))


def game_mechanic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per mechanic entry of each snapshot game, with the name resolved."""
    return game_mechanic_rows(page_games_scan(spark, tables_dir), mechanics_dimension(spark, tables_dir))


LOOKUP_FUNCTION = "mechanic_name"


def register_mechanic_lookup(spark: SparkSession, dim: DataFrame, function: str = LOOKUP_FUNCTION,
                             view: str = "mechanics_dim") -> str:
    """Register ``function(id)`` for SQL: the dictionary name of ``id`` or 'UNKNOWN'.

    A SQL function over a temporary view of the dimension; Spark decorrelates
    the lookup into a (broadcast) join, so calling it on a column stays
    JVM-side and distributed.
    """
    dim.createOrReplaceTempView(view)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function}(id STRING)
        RETURNS STRING
        RETURN coalesce((SELECT max(d.name) FROM {view} d WHERE d.mechanic_id = id), 'UNKNOWN')
        """
    )
    return function


def mechanic_lookup_sql_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id the snapshot cites, resolved through the registered SQL function."""
    fn = register_mechanic_lookup(spark, mechanics_dimension(spark, tables_dir))
    entries = page_games_scan(spark, tables_dir).select(F.explode("mechanic_ids").alias("mechanic_id"))
    entries.groupBy("mechanic_id").agg(F.count(F.lit(1)).alias("n_refs")).createOrReplaceTempView(
        "cited_mechanic_ids"
    )
    return spark.sql(
        f"SELECT mechanic_id, {fn}(mechanic_id) AS mechanics, n_refs FROM cited_mechanic_ids"
    )
