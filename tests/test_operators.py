"""Order-dependent operators and incremental merges against brute force, with a hot key."""

from __future__ import annotations

import os
import random

import pandas as pd
from pyspark.sql import functions as F

from meeplelens.operators.ordered import layout, next_on_layout, with_last_seen, with_positions, with_previous
from meeplelens.operators.ranking import top_k_per_group
from meeplelens.operators.stats import exact_quantiles, spearman
from meeplelens.sources import records as rec
from meeplelens.sources.tables import game_records


def _rows(seed=3, n=3000):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # A third of all rows belong to one hot key; some values are null.
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(40)}"
        value = None if rnd.random() < 0.1 else rnd.randrange(5)
        out.append((key, rnd.randrange(500), i, value))
    return out


def test_with_previous_and_last_seen_match_pandas(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, id long, v long")
    got = with_previous(df, ["k"], ["t", "id"], ["v"], partitions=13)
    got = with_last_seen(got, ["k"], ["t", "id"], "v", "last_v", partitions=11)
    got = {r.id: (r.prev_v, r.last_v) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).sort_values(["k", "t", "id"])
    pdf["prev"] = pdf.groupby("k")["v"].shift(1)
    pdf["last"] = pdf.groupby("k")["v"].ffill()
    for r in pdf.itertuples():
        want_prev = None if pd.isna(r.prev) else int(r.prev)
        want_last = None if pd.isna(r.last) else int(r.last)
        assert got[r.id] == (want_prev, want_last)


def test_positions_and_quantiles_match_sorting(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k string, t long, id long, v long")
    pos = with_positions(df, ["k"], ["t", "id"], partitions=9).collect()
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).sort_values(["k", "t", "id"])
    pdf["pos"] = pdf.groupby("k").cumcount() + 1
    want = dict(zip(pdf["id"], pdf["pos"]))
    assert all(r.first_pos == r.last_pos == want[r.id] for r in pos)
    vals = sorted(float(t) for _, t, _, _ in rows)
    q = {r.p: r.value for r in exact_quantiles(df.withColumn("x", F.col("t").cast("double")), "x", [0.1, 0.5, 0.9]).collect()}
    import math
    for p in (0.1, 0.5, 0.9):
        assert q[p] == vals[math.ceil(round(p * len(vals), 9)) - 1]


def test_spearman_handles_ties(spark):
    rows = [(float(i % 7), float((i * 3) % 11)) for i in range(200)]
    got = spearman(spark.createDataFrame(rows, "x double, y double"), "x", "y").first()
    pdf = pd.DataFrame(rows, columns=["x", "y"])
    want = pdf["x"].rank().corr(pdf["y"].rank())
    assert abs(got.rho - want) < 1e-9 and got.n == 200


def test_top_k_per_group_is_exact(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "k string, t long, id long, v long")
    got = top_k_per_group(df, ["k"], [F.col("t").asc(), F.col("id").asc()], 3, spread_by=["id"], buckets=8)
    got = {(r.k, r.place): r.id for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).sort_values(["k", "t", "id"])
    want = {}
    for k, g in pdf.groupby("k"):
        for place, i in enumerate(g["id"].head(3), start=1):
            want[(k, place)] = i
    assert got == want


def test_catalog_merge_in_any_batches_equals_one_pass(spark, tiny_dir, scratch_dir):
    records = game_records(spark, tiny_dir)
    full = {r.game_id: r for r in rec.current_catalog(records).collect()}
    landed = os.path.join(scratch_dir, "landed")
    catalog = None
    parts = records.randomSplit([1.0, 1.0, 1.0], seed=4)
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        new = rec.land_records(part, landed)
        catalog = rec.merge_catalog(catalog, new).checkpoint()
    merged = {r.game_id: r for r in catalog.collect()}
    assert merged == full
    assert spark.read.parquet(landed).count() == records.select("record_id").distinct().count()


def test_ranking_lifetime_merges_crawl_by_crawl(spark, small_dir):
    from meeplelens.plans import crawl

    ranks = crawl.crawl_game_ranks(spark, small_dir).checkpoint()
    full = sorted(crawl.ranking_lifetime(ranks).collect())
    crawls = sorted(r[0] for r in ranks.select("crawl_id").distinct().collect())
    stored = crawl.ranking_lifetime(ranks.where(F.col("crawl_id") == crawls[0]))
    for c in crawls[1:]:
        stored = crawl.merge_ranking_lifetime(stored, ranks.where(F.col("crawl_id") == c)).checkpoint()
    assert sorted(stored.collect()) == full


def test_missing_pages_are_those_without_a_good_fetch(spark, small_dir):
    from meeplelens.sources import pages, tables

    raw = tables.catalog_pages(spark, small_dir)
    missing = {r.skip for r in pages.skips_without_good_fetch(raw).collect()}
    snap = {r.skip for r in pages.landed_snapshot(raw).collect()}
    every = {r.skip for r in raw.select("skip").distinct().collect()}
    assert missing == every - snap


def test_price_history_merges_batches_in_arrival_order(spark, small_dir, scratch_dir):
    from meeplelens.plans import history
    from meeplelens.sources import records as rec
    from meeplelens.sources.tables import game_records

    records = game_records(spark, small_dir)
    full = sorted(history.price_runs(rec.distinct_records(records)).collect())
    landed_path = os.path.join(scratch_dir, "landed")
    bounds = records.agg(F.min("received_at"), F.max("received_at")).first()
    span = (bounds[1] - bounds[0]) / 4
    stored = None
    for i in range(4):
        lo = bounds[0] + span * i
        part = records.where((F.col("received_at") >= lo) & ((F.col("received_at") < lo + span) | F.lit(i == 3)))
        new = rec.land_records(part, landed_path)
        landed = spark.read.parquet(landed_path)
        if stored is None:
            stored = history.price_runs(new, keep_last=True).select(*history.HISTORY_COLUMNS)
        else:
            stored = history.merge_price_history(stored, new, landed)
        stored = stored.checkpoint()
    got = sorted(stored.select("game_id", "price_value", "valid_from", "valid_to", "n_records").collect())
    assert got == full


def test_next_on_layout_matches_pandas(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, t long, id long, v long")
    got = next_on_layout(layout(df, ["k"], ["t", "id"], partitions=13), ["k"], ["t", "id"], ["v", "id"])
    got = {r.id: (r.next_v, r.next_id) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).sort_values(["k", "t", "id"])
    pdf["nv"] = pdf.groupby("k")["v"].shift(-1)
    pdf["ni"] = pdf.groupby("k")["id"].shift(-1)
    for r in pdf.itertuples():
        want = (None if pd.isna(r.nv) else int(r.nv), None if pd.isna(r.ni) else int(r.ni))
        assert got[r.id] == want


def test_order_steps_leave_large_tables_in_place(spark):
    df = spark.createDataFrame(_rows(12), "k string, t long, id long, v long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        for got in (with_previous(df, ["k"], ["t", "id"], ["v"]), with_last_seen(df, ["k"], ["t", "id"], "v", "last_v"),
                    next_on_layout(layout(df, ["k"], ["t", "id"]), ["k"], ["t", "id"], ["v"])):
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_order_steps_with_null_keys_null_times_and_long_gaps(spark):
    # Both keys span several partitions; the values of the null key are partitions apart.
    rows = [(None if i % 2 else "a", None if i < 4 else i // 3, i, i if i % 150 == 1 or i % 2 == 0 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v long")
    order = ["t", "id"]
    prev = {r.id: r.prev_id for r in with_previous(df, ["k"], order, ["id"], partitions=12).collect()}
    after = {r.id: r.next_id for r in next_on_layout(layout(df, ["k"], order, partitions=12), ["k"], order, ["id"]).collect()}
    last = {r.id: r.last_v for r in with_last_seen(df, ["k"], order, "v", "last_v", partitions=12).collect()}
    assert prev == {i: i - 2 if i > 1 else None for i in range(600)}
    assert after == {i: i + 2 if i < 598 else None for i in range(600)}
    assert last == {i: i if i % 2 == 0 else (i - 1) // 150 * 150 + 1 for i in range(600)}
    empty = with_last_seen(with_previous(df.limit(0), ["k"], order, ["v"]), ["k"], order, "v", "last_v")
    assert empty.collect() == []


def test_landed_records_are_counted_in_one_shuffle(spark, tiny_dir):
    records = game_records(spark, tiny_dir)
    landed = rec.landed_records(records.union(records.limit(50))).checkpoint()
    got = rec.current_catalog(landed, once=True)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(got.collect(), key=str) == sorted(rec.current_catalog(records).collect(), key=str)
