"""Joins that spread the rows of frequent keys."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from strata.operators.joins import frequent_values, spread_left_join


def test_rows_of_a_frequent_key_are_spread_and_none_is_lost(spark):
    # 1 has half of the rows, a fifth have no key, 2 matches two rows and 3 none
    left = spark.range(20_000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 5 = 1 THEN NULL ELSE 2 + id % 4000 END AS k")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (5, "e")], "key bigint, name string")
    n, frequent = frequent_values(left, ["k"])
    assert n == 20_000 and frequent == {"k": [1]}
    joined = spread_left_join(left, right, "k", "key", frequent["k"], ["id"], tasks=16)
    plain = left.join(right, left["k"] == right["key"], "left")
    assert joined.columns == plain.columns
    assert Counter(joined.collect()) == Counter(plain.collect())
    sizes = [r["count"] for r in joined.hint("merge").groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 20_000 / 4


def test_no_rows_have_no_frequent_key(spark):
    assert frequent_values(spark.createDataFrame([], "a int, b string"), ["a", "b"]) == (0, {"a": [], "b": []})
