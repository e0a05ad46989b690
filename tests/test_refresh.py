"""Refresh runs against a service made up for the test, with failures, stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meeplelens.plans import refresh
from meeplelens.sources.fetch import page_service
from meeplelens.sources.pages import scan_games

GOOD = '{"games": [{"id": "g%d"}, {"id": "h%d"}]}'
ANSWERS = {0: [GOOD % (0, 0)], 100: ["<html>busy</html>", None, GOOD % (1, 1)], 200: ['{"games": ['] * 2,
           300: ['{"games": []}', GOOD % (3, 3)], 400: []}


class Service:
    """Answers from a list for each page; raises once ``limit`` pages have been asked for."""

    def __init__(self, spark, limit=None):
        self.asked, self.limit = [], limit
        rows = [(7, skip, k, 200, body) for skip, bodies in ANSWERS.items() for k, body in enumerate(bodies, 1)]
        self.answers = spark.createDataFrame(rows, "crawl_id long, skip long, attempt long, http_status int, body string")

    def __call__(self, requests):
        now = [(r["skip"], r["attempt"]) for r in requests.collect()]
        if self.limit is not None and len(self.asked) + len(now) > self.limit:
            raise ConnectionError("stopped")
        self.asked += now
        return self.answers.join(requests, ["crawl_id", "skip", "attempt"]).select(
            "crawl_id", "skip", F.lit("made up").alias("url"), "http_status", F.current_timestamp().alias("fetched_at"), "body")


def outcome(df):
    return {r["skip"]: (r["attempts"], r["complete"], r["last_status"], r["n_games"]) for r in df.collect()}


WANT = {0: (1, True, 200, 2), 100: (3, True, 200, 2), 200: (2, False, 200, None), 300: (1, True, 200, 0),
        400: (0, False, None, None)}


def test_failed_pages_are_requested_again_and_all_responses_land(spark, scratch_dir):
    wanted = spark.createDataFrame([(7, s) for s in [*ANSWERS, 0]], "crawl_id long, skip long")
    service = Service(spark)
    assert outcome(refresh.refresh_catalog(wanted, service, scratch_dir)) == WANT
    assert len(service.asked) == len(set(service.asked)) == 9
    pages = refresh.landed_pages(spark, scratch_dir)
    assert pages.count() == pages.select("page_id").distinct().count() == 7
    assert sorted(r["game_id"] for r in refresh.listed_games(spark, scratch_dir).collect()) == ["g0", "g1", "h0", "h1"]
    assert sorted(r["skip"] for r in spark.read.parquet(os.path.join(scratch_dir, "incomplete")).collect()) == [200, 400]


def test_a_stopped_run_requests_no_landed_page_again(spark, scratch_dir):
    wanted = spark.createDataFrame([(7, s) for s in ANSWERS], "crawl_id long, skip long")
    first, second = Service(spark, limit=3), Service(spark)
    with pytest.raises(ConnectionError):
        refresh.refresh_catalog(wanted, first, scratch_dir, pages_a_step=1)
    assert len(first.asked) == 3
    assert outcome(refresh.refresh_catalog(wanted, second, scratch_dir, pages_a_step=1)) == WANT
    assert not set(first.asked) & set(second.asked)
    more = wanted.union(spark.createDataFrame([(8, 0)], "crawl_id long, skip long"))
    third = Service(spark)
    assert refresh.refresh_catalog(more, third, scratch_dir).count() == len(WANT) + 1 and third.asked == [(0, 1)]


def test_live_pages_and_unreachable_ones(spark, scratch_dir):
    served = os.path.join(scratch_dir, "served")
    os.makedirs(served)
    with open(os.path.join(served, "0.json"), "w", encoding="utf-8") as page:
        page.write(GOOD % (5, 5))
    wanted = spark.createDataFrame([(1, 0), (1, 100)], "crawl_id long, skip long")
    found = refresh.refresh_catalog(wanted, page_service(f"file://{served}/%d.json", 2), os.path.join(scratch_dir, "run"), max_attempts=2)
    assert outcome(found) == {0: (1, True, 200, 2), 100: (2, False, 0, None)}


def test_wanted_pages_are_read_once_and_bodies_checked_once(spark, scratch_dir, monkeypatch):
    reads = spark.sparkContext.accumulator(0)

    def count(row):
        reads.add(1)
        return row

    plans = []

    def scan(pages, extra):
        plans.append(pages._jdf.queryExecution().optimizedPlan().toString())
        return scan_games(pages, extra)

    monkeypatch.setattr(refresh, "scan_games", scan)
    listed = spark.sparkContext.parallelize([(7, s) for s in [*ANSWERS, 0]], 2).map(count)
    wanted = spark.createDataFrame(listed, "crawl_id long, skip long")
    assert outcome(refresh.refresh_catalog(wanted, Service(spark), scratch_dir)) == WANT
    assert reads.value == len(ANSWERS) + 1
    assert plans and not any("parse" in plan.lower() for plan in plans)
