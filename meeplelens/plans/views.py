"""Named SQL views over the main tables, for analysts who prefer SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from meeplelens.plans.pages import game_mechanic_table, mechanics_dimension, register_mechanic_lookup
from meeplelens.plans.records import current_game_catalog, record_game_mechanic_table


def register_catalog_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the main tables as temporary views and the mechanic lookup function.

    Views: ``game_mechanic`` (snapshot game-mechanic rows), ``current_catalog``
    (one row per game from the feed), ``record_game_mechanic`` and
    ``mechanics``; function: ``mechanic_name(id)``.  Views are lazy plans,
    so registering them runs nothing.
    """
    views = {
        "game_mechanic": game_mechanic_table(spark, tables_dir),
        "current_catalog": current_game_catalog(spark, tables_dir),
        "record_game_mechanic": record_game_mechanic_table(spark, tables_dir),
        "mechanics": mechanics_dimension(spark, tables_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    register_mechanic_lookup(spark, views["mechanics"])
    return list(views)
