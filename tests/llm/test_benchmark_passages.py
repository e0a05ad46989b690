"""Short and changed benchmark passages at every position of a text."""

from __future__ import annotations

import itertools

from meeplelens.llm import decontamination


def test_passages_are_found_wherever_they_stand_and_whichever_words_are_replaced(spark):
    short, long = [f"s{k}" for k in range(7)], [f"w{k}" for k in range(15)]
    texts = [[*(f"x{k}" for k in range(before)), *short, "end"] for before in range(8)]
    for n, gone in enumerate(itertools.combinations(range(15), 3)):
        texts.append([*(f"x{k}" for k in range(n % 4)), *("other" if k in gone else w for k, w in enumerate(long)), "end"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(i, 1 if i < 8 else 2) for i in range(len(texts))}
