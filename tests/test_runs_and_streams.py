"""Resumable report runs and streaming jobs stopped and restarted part-way."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from meeplelens.plans import pages as page_jobs
from meeplelens.plans.reports import run_reports


def _split_by_arrival(spark, df, order_col, folder, parts=4):
    """Write ``df`` as ``parts`` files in arrival order, as a feed would land them."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, *df.columns[:1])))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(1, parts + 1)]


def _land(src, dst):
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(dst, os.path.basename(src) + "-" + name))


def test_report_run_resumes_without_rewriting(spark, tiny_dir, scratch_dir):
    run = os.path.join(scratch_dir, "run")
    gm = run_reports(spark, tiny_dir, run, show=False)
    stamp = os.path.getmtime(os.path.join(run, "mechanic_ratings", "_SUCCESS"))
    shutil.rmtree(os.path.join(run, "year_ratings"))
    again = run_reports(spark, tiny_dir, run, show=False)
    assert os.path.getmtime(os.path.join(run, "mechanic_ratings", "_SUCCESS")) == stamp
    assert os.path.exists(os.path.join(run, "year_ratings", "_SUCCESS"))
    assert sorted(gm.collect()) == sorted(again.collect()) == sorted(page_jobs.game_mechanic_table(spark, tiny_dir).collect())


def record_windows(spark, tiny_dir):
    from meeplelens.streaming.streaming_sql import WATCH_HOURLY_STREAM_SQL
    from tests.compare import duck

    from pyspark.sql import Row

    con = duck(tiny_dir)
    cols = [d[0] for d in con.execute(WATCH_HOURLY_STREAM_SQL).description]
    return [Row(**dict(zip(cols, r))) for r in con.execute(WATCH_HOURLY_STREAM_SQL).fetchall()]
