"""Benchmark passages in training texts, found by spaced seeds.

A mask picks some of seven neighbouring words and ignores the others.  Equal
hashes of the picked words in a text and in a benchmark item are a hit even if
an ignored word was replaced; the words around a hit are then compared one by
one.  All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MASKS = ("1110011", "1101101", "1011110")
SPAN = 7
PASSAGE_WORDS = 20
MIN_EQUAL = 0.8
BROADCAST_SEEDS = 2_000_000


def word_hashes(text: str) -> Column:
    """Hashes of a text's words: lower-cased runs of letters and digits."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, key: str, words: str) -> DataFrame:
    """``key``, ``at`` and ``seed`` for every mask at every word; none in texts shorter than a mask."""
    starts = F.when(F.size(words) >= SPAN, F.sequence(F.lit(1), F.size(words) - SPAN + 1))
    spans = texts.select(
        key, F.posexplode(F.transform(starts, lambda i: F.slice(words, i, SPAN))).alias("at", "span")
    )
    hashes = F.array(*(
        F.xxhash64(F.lit(m), *(F.get("span", F.lit(k)) for k, on in enumerate(mask) if on == "1"))
        for m, mask in enumerate(MASKS)
    ))
    return spans.select(key, "at", F.explode(hashes).alias("seed"))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which rows of ``docs(doc_id, text)`` hold passages of ``benchmark(item_id, text)``.

    A passage is ``PASSAGE_WORDS`` words of an item, or the whole of a shorter
    one, of which ``MIN_EQUAL`` stand in the text at the same distances.  One
    row for each document and item: doc_id, item_id, n_places (different
    alignments) and equal (best share of equal words).  Texts and items of
    fewer than ``SPAN`` words, null ones included, match nothing; repeated
    rows are reported once, and items without an id are left out.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", word_hashes("text").alias("item_words")).distinct()
    seeds = _seeds(items, "item_id", "item_words").withColumnRenamed("at", "item_at")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    texts = docs.select("doc_id", word_hashes("text").alias("words"))
    hits = _seeds(texts, "doc_id", "words").join(seeds, "seed")
    places = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    by_text = places.join(items, "item_id").groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.collect_list(F.struct("item_id", "item_words", "shift")).alias("places")
    )
    found = docs.select("doc_id", "text").join(by_text, F.col("doc_id").eqNullSafe(F.col("hit_id")))
    compared = found.select("doc_id", word_hashes("text").alias("words"), "places").select(
        "doc_id", F.inline(F.transform("places", lambda p: F.struct(
            p["item_id"].alias("item_id"),
            F.transform(p["item_words"], lambda w, i: F.coalesce(
                F.when(i + p["shift"] >= 0, F.get("words", i + p["shift"])) == w, F.lit(False)
            ).cast("int")).alias("equal"),
        )))
    )
    length = F.least(F.size("equal"), F.lit(PASSAGE_WORDS))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda n, x: n + x)
    windows = F.transform(F.sequence(F.lit(1), F.size("equal") - length + 1),
                          lambda i: total(F.slice("equal", i, length)))
    enough = compared.where(total(F.col("equal")) >= MIN_EQUAL * length).select(
        "doc_id", "item_id", (F.array_max(windows) / length).alias("share")
    ).where(F.col("share") >= MIN_EQUAL)
    return enough.groupBy("doc_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_places"), F.max("share").alias("equal")
    )


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items whose passages stand in documents."""
    return find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
