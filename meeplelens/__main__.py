"""Run the catalog reports from the command line.

    python -m meeplelens TABLES_DIR RUN_DIR

TABLES_DIR holds catalog_pages.parquet and mechanic_defs.parquet; RUN_DIR
receives the snapshot, the game-mechanic table, quarantined pages and the CSV
reports.  Running again with the same RUN_DIR resumes after the last finished
step.  Use spark-submit to run it on a cluster.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from meeplelens.plans.reports import run_reports


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName("meeplelens-reports").getOrCreate()
    run_reports(spark, argv[0], argv[1], show=True)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
