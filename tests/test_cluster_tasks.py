"""k-means steps over rows spread thinly over many partitions."""

from __future__ import annotations

from meeplelens.operators.models import kmeans_fixed_point


def test_few_rows_in_many_partitions_take_few_tasks(spark):
    rows = spark.range(400).selectExpr("id", "cast(id % 8 AS double) * 10 + rand(1) AS x", "rand(2) AS y").repartition(40)
    out = kmeans_fixed_point(rows, ["x", "y"], 8)
    assert out.rdd.getNumPartitions() == 1
    assert out.count() == 400 and out.select("cluster").distinct().count() == 8
