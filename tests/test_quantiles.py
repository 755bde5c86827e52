import random

import pytest
from pyspark.sql import functions as F

from zonal.operators import quantiles


@pytest.mark.parametrize("few, buckets", [(10_000, 1000), (5, 3), (0, 2)])
def test_equals_the_percentile_of_spark(spark, monkeypatch, few, buckets):
    monkeypatch.setattr(quantiles, "FEW_ROWS", few)
    monkeypatch.setattr(quantiles, "BUCKETS", buckets)
    choose = random.Random(5)
    rows = [(choose.choice(["a", "b", None]), choose.gauss(0, 1) ** 5) for _ in range(200)]
    rows += [("same", 2.5)] * 9 + [("one", -1.0), ("two", 1.0), ("two", 4.0), ("none", None), ("a", None)] + [("b", 1e12)] * 3
    table = spark.createDataFrame(rows, "key0 string, v double")
    wanted = {"low": 0.0, "median": 0.5, "high": 0.9}
    found = quantiles.exact_quantiles(table, ["key0"], F.col("v"), wanted)
    direct = table.groupBy("key0").agg(F.count("v").alias("n"), *[F.percentile("v", p).alias(name) for name, p in wanted.items()])
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in direct.where("n > 0").collect()}
    assert quantiles.exact_quantiles(table.limit(0), ["key0"], F.col("v"), wanted).count() == 0
