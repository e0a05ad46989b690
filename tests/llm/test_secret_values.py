"""Random values written after a name and an equals sign."""

from __future__ import annotations

from meeplelens.llm import secret_scan


def test_values_after_a_name_are_tested_by_themselves(spark):
    # These credentials are made up for the test.
    key = "wJalrXUtnFEMIK7MDENGbPxRfiCYzq83Rv0LkTs2"
    rows = [(1, f"SESSION_ID={key}"), (2, f"auth={key}== next"), (3, f"{key}="), (4, "=" * 40), (5, f"a={key}&b=2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan(docs).collect()}
    n = len(key)
    assert found == {1: f"random:11:{11 + n}", 2: f"random:5:{7 + n}", 3: f"random:0:{n + 1}", 4: "", 5: f"random:2:{2 + n}"}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask(docs).collect()}
    assert masked[1] == "SESSION_ID=[SECRET]" and masked[2] == "auth=[SECRET] next"


def test_spans_do_not_depend_on_neighbouring_texts(spark):
    # Tokens made up for the test.
    value = "q7RkZ2mXv9LbT4wNc8HdJ1sYp6Gf"
    texts = [f"id {value}==", "== and more", f"{value}== end", "x", f"see {value}="]
    together = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    alone = {i: secret_scan.scan(together.where(f"doc_id = {i}")).first()["spans"] for i in range(len(texts))}
    assert {r["doc_id"]: r["spans"] for r in secret_scan.scan(together).collect()} == alone


def test_many_tokens_in_one_text(spark):
    text = " ".join(f"password=abc{k}def Zx{k:08}kQ9vLm2Rt7Wp4Yb" for k in range(50_000))
    row = secret_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_assign"] == 50_000
