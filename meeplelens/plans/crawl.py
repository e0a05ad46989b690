"""Jobs that assess crawls of the ranking and follow games across crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meeplelens.functions.columns import parse_price
from meeplelens.functions.pages import listed_games, with_body_reason
from meeplelens.operators.ordered import with_last_seen
from meeplelens.plans.pages import landed_page_snapshot, page_games_scan
from meeplelens.plans.records import current_game_catalog
from meeplelens.session import checkpoint_root
from meeplelens.sources import pages as pg
from meeplelens.sources import tables
from meeplelens.sources.records import distinct_records

HOUR_MICROS = 3_600_000_000


def _distinct_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page_id with its body check; bodies are dropped after the check."""
    raw = tables.catalog_pages(spark, tables_dir)
    checked = with_body_reason(raw, games_count="n_games")
    return checked.drop("body").dropDuplicates(["page_id"])


def crawl_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: fetches, failures, retries, late landings and games on the newest good pages."""
    f = _distinct_fetches(spark, tables_dir)
    good = F.col("reason").isNull()
    late = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) > HOUR_MICROS
    per_skip = f.groupBy("crawl_id", "skip").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(good).alias("good"),
        F.count_if(~good).alias("malformed"),
        F.count_if((F.col("http_status") < 200) | (F.col("http_status") > 299)).alias("status_error"),
        F.count_if(late).alias("late"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max(F.when(good, F.struct("fetched_at", "page_id", "n_games"))).alias("newest_good"),
    )
    return per_skip.groupBy("crawl_id").agg(
        F.sum("fetches").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_skips"),
        F.count_if(F.col("good") > 0).cast("long").alias("n_good_skips"),
        F.sum("malformed").cast("long").alias("n_malformed"),
        F.sum("status_error").cast("long").alias("n_status_error"),
        F.count_if(F.col("fetches") > 1).cast("long").alias("n_retried_skips"),
        F.sum("late").cast("long").alias("n_late"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
        F.coalesce(F.sum("newest_good.n_games"), F.lit(0)).cast("long").alias("n_games"),
    )


def failed_page_refetch_plan(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """(crawl, skip) pairs without any well-formed fetch, with what the last attempt got."""
    f = _distinct_fetches(spark, tables_dir)
    per = f.groupBy("crawl_id", "skip").agg(
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "page_id", "url", "http_status")).alias("last"),
    )
    plan = per.where(F.col("good") == 0).select(
        "crawl_id", "skip", F.col("last.url").alias("url"), "attempts",
        F.col("last.http_status").alias("last_status"), F.col("last.fetched_at").alias("last_fetched_at"),
    )
    if output:
        plan.write.mode("overwrite").parquet(output)
    return plan


def crawl_game_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(crawl_id, game_id, rank): best rank of each game listed in each crawl."""
    newest = pg.newest_good_fetch(tables.catalog_pages(spark, tables_dir), ("crawl_id", "skip"))
    games = pg.scan_games(newest, extra=("crawl_id", "game_id"))
    return (
        games.where(F.col("game_id").isNotNull())
        .groupBy("crawl_id", "game_id")
        .agg(F.min("rank").alias("rank"))
    )


def crawl_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's rank per crawl and its movement since its previous crawl.

    The window runs per game over its crawls; a game appears at most once per
    crawl, so each window partition is bounded by the number of crawls.
    """
    ranks = crawl_game_ranks(spark, tables_dir)
    w = Window.partitionBy("game_id").orderBy("crawl_id")
    return (
        ranks.withColumn("prev_crawl_id", F.lag("crawl_id").over(w))
        .withColumn("prev_rank", F.lag("rank").over(w))
        .withColumn("rank_change", F.col("prev_rank") - F.col("rank"))
        .select("crawl_id", "game_id", "rank", "prev_crawl_id", "prev_rank", "rank_change")
    )


def _numbered_crawls(listed: DataFrame) -> DataFrame:
    """crawl_id, its number ``n`` in order, the next crawl_id and how many crawls there are.

    One row per crawl run: a short list, so ordered windows over it are cheap.
    """
    order = Window.orderBy("crawl_id")
    return listed.select("crawl_id").distinct().select(
        "crawl_id", F.row_number().over(order).alias("n"), F.lead("crawl_id").over(order).alias("next_crawl"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_crawls"),
    )


def crawl_entries_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games entering or leaving the ranking between consecutive crawls.

    A gap between the numbers of two crawls that list a game is an exit after
    the first and an entry in the second.
    """
    pairs = crawl_game_ranks(spark, tables_dir).select("crawl_id", "game_id")
    w = Window.partitionBy("game_id").orderBy("n")
    seen = pairs.join(_numbered_crawls(pairs), "crawl_id").select(
        "*", F.lag("n", 1, 0).over(w).alias("before"), F.lead("n").over(w).alias("after"))
    entered = F.when((F.col("n") > 1) & (F.col("before") < F.col("n") - 1),
                     F.struct("crawl_id", F.lit("entered").alias("change")))
    left = F.when(F.col("next_crawl").isNotNull() & (F.col("after").isNull() | (F.col("after") > F.col("n") + 1)),
                  F.struct(F.col("next_crawl").alias("crawl_id"), F.lit("left").alias("change")))
    return seen.select("game_id", F.explode(F.array(entered, left)).alias("c")).where("c IS NOT NULL").select(
        "c.crawl_id", "game_id", "c.change")


def crawl_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game listed in each crawl, once: its best-ranked element, with the fetch time of the page."""
    newest = pg.newest_good_fetch(tables.catalog_pages(spark, tables_dir), ("crawl_id", "skip"))
    games = pg.scan_games(newest, extra=("crawl_id", "game_id", "fetched_at")).where(F.col("game_id").isNotNull())
    best = F.min(F.struct(F.col("rank").isNull(), "rank", "skip", "position", "fetched_at", "price", "average_user_rating"))
    return games.groupBy("crawl_id", "game_id").agg(best.alias("b")).select(
        "crawl_id", "game_id", F.col("b.fetched_at").alias("listed_at"), "b.rank", "b.price", "b.average_user_rating")


def listing_feed_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing beside the game's newest feed record at that moment, with the prices and ratings of both.

    Listings and records are laid out together by game and time, and the last
    record is carried forward, so a game with very many records is spread
    over many tasks.
    """
    listings = crawl_listings(spark, tables_dir).select(
        "game_id", F.col("listed_at").alias("at"), F.lit(1).alias("listed"), F.col("crawl_id").alias("id"),
        parse_price("price").alias("price"), F.col("average_user_rating").alias("rating"))
    records = tables.game_records(spark, tables_dir).select(
        "game_id", F.col("polled_at").alias("at"), F.lit(0).alias("listed"), F.col("record_id").alias("id"),
        parse_price("price").alias("price"), F.col("average_user_rating").alias("rating"))
    events = listings.unionByName(records).withColumn(
        "record", F.when(F.col("listed") == 0, F.struct("id", "price", "rating")))
    seen = with_last_seen(events, ["game_id"], ["at", "listed", "id"], "record", "last")
    return seen.where(F.col("listed") == 1).select(
        F.col("id").alias("crawl_id"), "game_id", F.col("at").alias("listed_at"), F.col("last.id").alias("record_id"),
        F.col("price").alias("listing_price"), F.col("last.price").alias("feed_price"),
        F.col("rating").alias("listing_rating"), F.col("last.rating").alias("feed_rating"))


def newcomer_cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry crawl and age in crawls, how many of the new games are listed, and their mean rank and rating.

    Games of the very first crawl are left out, as their age is unknown.
    """
    checkpoint_root(spark)
    listings = crawl_listings(spark, tables_dir).select("crawl_id", "game_id", "rank", "average_user_rating").checkpoint()
    crawls = _numbered_crawls(listings)
    numbered = listings.join(crawls.select("crawl_id", "n"), "crawl_id")
    entries = numbered.groupBy("game_id").agg(F.min("n").alias("entry")).where(F.col("entry") > 1)
    later = numbered.join(entries, "game_id").groupBy("entry", (F.col("n") - F.col("entry")).alias("age")).agg(
        F.count(F.lit(1)).alias("n_listed"), F.avg("rank").alias("mean_rank"), F.avg("average_user_rating").alias("mean_rating"))
    ages = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("n_games")).join(
        crawls.withColumnRenamed("n", "entry"), "entry"
    ).select(F.col("crawl_id").alias("entry_crawl"), "entry", "n_games",
             F.explode(F.sequence(F.lit(0), (F.col("n_crawls") - F.col("entry")).cast("int"))).alias("age"))
    return ages.join(later, ["entry", "age"], "left").select(
        "entry_crawl", "age", "n_games", F.coalesce("n_listed", F.lit(0)).alias("n_listed"), "mean_rank", "mean_rating")


def ranking_lifetime(history: DataFrame) -> DataFrame:
    """Per game: first and last crawl, crawls seen, best rank and the earliest crawl reaching it."""
    best = F.min(F.when(F.col("rank").isNotNull(), F.struct("rank", "crawl_id")))
    return history.groupBy("game_id").agg(
        F.min("crawl_id").alias("first_crawl"),
        F.max("crawl_id").alias("last_crawl"),
        F.count(F.lit(1)).alias("n_crawls"),
        best.alias("b"),
    ).select(
        "game_id", "first_crawl", "last_crawl", "n_crawls",
        F.col("b.rank").alias("best_rank"), F.col("b.crawl_id").alias("best_crawl"),
    )


def merge_ranking_lifetime(stored: DataFrame, new_crawls: DataFrame) -> DataFrame:
    """Fold the (crawl_id, game_id, rank) rows of crawls not yet merged into the stored table."""
    fresh = ranking_lifetime(new_crawls)
    both = stored.unionByName(fresh)
    best = F.min(F.when(F.col("best_rank").isNotNull(), F.struct("best_rank", "best_crawl")))
    return both.groupBy("game_id").agg(
        F.min("first_crawl").alias("first_crawl"),
        F.max("last_crawl").alias("last_crawl"),
        F.sum("n_crawls").alias("n_crawls"),
        best.alias("b"),
    ).select(
        "game_id", "first_crawl", "last_crawl", "n_crawls",
        F.col("b.best_rank").alias("best_rank"), F.col("b.best_crawl").alias("best_crawl"),
    )


def game_ranking_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last appearance and best rank of every game in the crawled ranking."""
    return ranking_lifetime(crawl_game_ranks(spark, tables_dir))


def rank_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each game's rank moves between the crawls it appears in.

    From the rank history: crawls with a rank, mean and population standard
    deviation of the rank, how many moves up and down, and the largest rise
    and fall between consecutive appearances.  One aggregation per game.
    """
    h = crawl_rank_history(spark, tables_dir)
    change = F.col("rank_change")
    return h.groupBy("game_id").agg(
        F.count("rank").alias("n_ranked"),
        F.avg("rank").alias("mean_rank"),
        F.stddev_pop("rank").alias("rank_stddev"),
        F.count_if(change > 0).cast("long").alias("n_rises"),
        F.count_if(change < 0).cast("long").alias("n_falls"),
        F.max(F.when(change > 0, change)).alias("largest_rise"),
        (-F.min(F.when(change < 0, change))).alias("largest_fall"),
    )


def page_rank_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot games whose rank is missing or disagrees with their position, and repeated ranks."""
    games = page_games_scan(spark, tables_dir)
    expected = F.col("skip") + F.col("position") + 1
    wrong = games.where(F.col("rank").isNull() | (F.col("rank") != expected)).select(
        "skip", "position", "rank", expected.alias("expected_rank"),
        F.when(F.col("rank").isNull(), F.lit("null_rank")).otherwise(F.lit("rank_mismatch")).alias("issue"),
    )
    repeated = (
        games.where(F.col("rank").isNotNull())
        .groupBy("rank")
        .agg(F.count_distinct("skip").alias("pages"), F.min("skip").alias("skip"))
        .where(F.col("pages") >= 2)
        .select(
            "skip", F.lit(None).cast("int").alias("position"), "rank",
            F.lit(None).cast("long").alias("expected_rank"), F.lit("rank_repeated").alias("issue"),
        )
    )
    return wrong.unionByName(repeated)


def _json_kind(schema_text, is_long):
    """The kind of a JSON value; a whole number beyond the range of a bigint is stored as a decimal."""
    beyond_long = schema_text.startswith("DECIMAL") & schema_text.endswith(",0)") & ~is_long
    return (
        F.when(schema_text.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | beyond_long, F.lit("integer"))
        .when(schema_text.startswith("DECIMAL") | schema_text.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
        .when(schema_text == "STRING", F.lit("string"))
        .when(schema_text == "BOOLEAN", F.lit("boolean"))
        .when(schema_text == "VOID", F.lit("null"))
        .when(schema_text.startswith("ARRAY"), F.lit("array"))
        .when(schema_text.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("other"))
    )


def page_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and JSON value kinds found in game elements of every well-formed landed page."""
    raw = tables.catalog_pages(spark, tables_dir)
    good = with_body_reason(raw).where(F.col("reason").isNull()).dropDuplicates(["page_id"])
    elements = good.select(
        "page_id",
        F.explode(F.try_variant_get(F.try_parse_json("body"), "$.games", "array<variant>")).alias("g"),
    ).where(F.col("g").isNotNull() & ~F.is_variant_null("g"))
    elements.createOrReplaceTempView("_game_elements")
    kv = spark.sql(
        "SELECT e.page_id, kv.key, kv.value FROM _game_elements e, LATERAL variant_explode(e.g) AS kv"
    )
    # Pages that repeat a key have no variant; their elements are read one by one.
    texts = good.where(F.try_parse_json("body").isNull()).select("page_id", F.explode(listed_games()).alias("g"))
    kv = kv.unionByName(texts.select("page_id", F.explode(F.from_json("g", "map<string,variant>")).alias("key", "value")))
    kv = kv.select("page_id", "key", F.schema_of_variant("value").alias("s"),
                   F.try_variant_get("value", "$", "bigint").isNotNull().alias("is_long"))
    return kv.groupBy("key", _json_kind(F.col("s"), F.col("is_long")).alias("kind")).agg(
        F.count(F.lit(1)).alias("n_elements"), F.count_distinct("page_id").alias("n_pages")
    )


def _price_form(price):
    t = F.trim(price)
    return (
        F.when(price.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(parse_price(price).isNotNull(), F.lit("decimal"))
        .otherwise(F.lit("not_a_number"))
    )


def price_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How prices are written in the snapshot and the feed, and how many are unreadable."""
    page_prices = page_games_scan(spark, tables_dir).select(F.lit("pages").alias("source"), "price")
    feed_prices = distinct_records(
        tables.game_records(spark, tables_dir).select("record_id", "price")
    ).select(F.lit("records").alias("source"), "price")
    both = page_prices.unionByName(feed_prices)
    return both.groupBy("source", _price_form(F.col("price")).alias("form")).agg(
        F.count(F.lit(1)).alias("n_values"),
        (F.count_distinct("price") + F.max(F.col("price").isNull().cast("int"))).alias("n_distinct"),
    )


def catalog_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which games the snapshot and the feed each hold, and how far their ranks differ."""
    snap = pg.scan_games(landed_page_snapshot(spark, tables_dir), extra=("game_id",))
    in_snap = (
        snap.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.min("rank").alias("snapshot_rank"))
        .withColumn("in_snapshot", F.lit(True))
    )
    feed = current_game_catalog(spark, tables_dir, fields=["rank"]).select(
        "game_id", F.col("rank").alias("feed_rank"), F.lit(True).alias("in_feed")
    )
    both = in_snap.join(feed, "game_id", "full_outer")
    return both.select(
        "game_id",
        F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
        "snapshot_rank", "feed_rank",
        (F.col("feed_rank") - F.col("snapshot_rank")).alias("rank_gap"),
    )
