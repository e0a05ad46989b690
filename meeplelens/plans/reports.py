"""The catalog report jobs and the resumable run that produces all of them.

Every report reads the game-mechanic table.  ``catalog_report_run`` stores the
snapshot and that table once and derives all reports from the stored copy.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from meeplelens import sinks
from meeplelens.operators import reports
from meeplelens.plans.pages import game_mechanic_table, mechanics_dimension
from meeplelens.session import fresh_dir, step_done
from meeplelens.sources import pages, tables
from meeplelens.operators.tables import game_mechanic_rows


def top_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-ranked games with their sorted mechanic names."""
    return reports.top_games(game_mechanic_table(spark, tables_dir))


def rating_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of rating with price and with playing time (one row)."""
    return reports.rating_correlations(game_mechanic_table(spark, tables_dir))


def minmax_normalized_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation triples rescaled to [0, 1] per variable."""
    return reports.minmax_normalized_series(game_mechanic_table(spark, tables_dir))


def player_mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiplayer-only against solo-capable game counts (one row)."""
    return reports.player_mode_counts(game_mechanic_table(spark, tables_dir))


def mechanic_popularity(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Mechanic frequencies, most frequent first; written as CSV when ``output`` is given."""
    df = reports.mechanic_popularity(game_mechanic_table(spark, tables_dir))
    if output:
        sinks.write_csv_report(df, output)
    return df


def mechanic_ratings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Mean rating of known mechanics used at least three times, best first."""
    df = reports.mechanic_ratings(game_mechanic_table(spark, tables_dir))
    if output:
        sinks.write_csv_report(df, output)
    return df


def year_ratings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publication years with at least three names, by mean rating, best first."""
    df = reports.year_ratings(game_mechanic_table(spark, tables_dir))
    if output:
        sinks.write_csv_report(df, output)
    return df


def run_reports(spark: SparkSession, tables_dir: str, run_dir: str, show: bool = True) -> DataFrame:
    """Build the game-mechanic table once and produce all six reports, resumably.

    Each step writes one folder below ``run_dir`` and is skipped when that
    folder already holds Spark's success marker, so a run stopped part-way
    and started again with the same ``run_dir`` continues from the last
    finished step.  Quarantined pages go to their own folder and never stop
    the run; page offsets without any well-formed fetch are listed in
    ``missing_pages``.  Returns the stored game-mechanic table.
    """
    def step(name):
        return os.path.join(run_dir, name)

    pending = [s for s in ("quarantine", "snapshot", "missing_pages") if not step_done(spark, step(s))]
    if pending:
        # Both steps need the body check; parse every body once for the run.
        checked = pages.checked_pages(tables.catalog_pages(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
        if "quarantine" in pending:
            sinks.write_table(pages.quarantined_from_checked(checked), step("quarantine"))
        if "snapshot" in pending:
            sinks.write_table(pages.snapshot_from_checked(checked), step("snapshot"))
        if "missing_pages" in pending:
            sinks.write_table(pages.missing_from_checked(checked), step("missing_pages"))
        checked.unpersist()
    if not step_done(spark, step("game_mechanic")):
        snapshot = spark.read.parquet(step("snapshot"))
        dim = mechanics_dimension(spark, tables_dir)
        sinks.write_table(game_mechanic_rows(pages.scan_games(snapshot), dim), step("game_mechanic"))
    gm = spark.read.parquet(step("game_mechanic"))

    for name, build in (
        ("mechanic_popularity", reports.mechanic_popularity),
        ("mechanic_ratings", reports.mechanic_ratings),
        ("year_ratings", reports.year_ratings),
    ):
        if not step_done(spark, step(name)):
            sinks.write_csv_report(build(gm), step(name))

    if show:
        gm.show(20, truncate=False)
        reports.top_games(gm).show(10, truncate=False)
        reports.rating_correlations(gm).show()
        reports.player_mode_counts(gm).show()
        for name in ("mechanic_popularity", "mechanic_ratings", "year_ratings"):
            spark.read.csv(step(name)).show(20, truncate=False)
    return gm


def catalog_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A complete report run in a new run folder below the checkpoint root, showing its reports."""
    return run_reports(spark, tables_dir, fresh_dir(spark, "catalog_report_run"), show=True)
