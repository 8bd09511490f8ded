"""Properties of the history and key operators against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.history import keep_latest, version_end_date
from strata.operators.keys import dense_key
from strata.operators.quality import orphans


def global_window_key(df, order_by, key):
    """The single-task numbering the distributed key must equal."""
    rest = [c for c in df.columns if c not in order_by]
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in list(order_by) + rest])
    return df.select(F.row_number().over(w).cast("bigint").alias(key), *df.columns)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dense_key_equals_global_window(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # few distinct leading values (one NULL), repeats, NULLs in the second key
        a = rnd.choice([None, dt.date(2011, 7, 1), dt.date(2012, 7, 1)])
        b = rnd.choice([None, "x", "y", "Y", "é", "長"]) if i % 7 else None
        rows.append((a, b, rnd.randint(0, 50)))
    rows += rows[:40]  # fully equal rows
    df = spark.createDataFrame(rows, "a date, b string, c int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "3", "300"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            keyed = dense_key(df, ["a", "b"], "k")
            assert rows_of(keyed) == rows_of(global_window_key(df, ["a", "b"], "k"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_dense_key_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert dense_key(df, ["a"], "k").count() == 0


def test_keep_latest_null_date_wins_then_tie_break(spark):
    rows = [
        (1, dt.date(2020, 1, 1), "b"),
        (1, None, "z"),
        (1, dt.date(2021, 1, 1), "a"),
        (2, dt.date(2021, 1, 1), "b"),
        (2, dt.date(2021, 1, 1), "a"),
        (2, dt.date(2021, 1, 1), None),
        (3, None, None),
        (3, None, "q"),
    ]
    df = spark.createDataFrame(rows, "id int, d date, t string")
    got = sorted(tuple(r) for r in keep_latest(df, "id", "d", ["t"]).collect())
    assert got == [(1, None, "z"), (2, dt.date(2021, 1, 1), "a"), (3, None, "q")]


def test_keep_latest_one_hot_key(spark):
    rnd = random.Random(3)
    rows = [(11000 if i % 3 else i, dt.date(2011, 1, 1) + dt.timedelta(days=rnd.randint(0, 900))) for i in range(5000)]
    df = spark.createDataFrame(rows, "id int, d date")
    latest = {r[0]: r[1] for r in keep_latest(df, "id", "d", []).collect()}
    expected: dict[int, dt.date] = {}
    for k, d in rows:
        expected[k] = max(expected.get(k, d), d)
    assert latest == expected


def test_version_end_date_never_overlaps(spark):
    rows = [
        ("A", dt.datetime(2011, 7, 1), 1),
        ("A", dt.datetime(2012, 7, 1), 2),
        ("A", dt.datetime(2013, 7, 1), 3),
        ("B", dt.datetime(2012, 7, 1), 4),
        ("B", None, 5),
        (None, dt.datetime(2011, 7, 1), 6),
        (None, dt.datetime(2012, 7, 1), 7),
    ]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, id int")
    got = {r["id"]: r["e"] for r in version_end_date(df, ["k"], "s", ["id"], "e").collect()}
    assert got == {
        1: dt.date(2012, 6, 30), 2: dt.date(2013, 6, 30), 3: None,
        4: None, 5: None, 6: dt.date(2012, 6, 30), 7: None,
    }


def test_orphans_of_a_frequent_key_stay_spread(spark):
    # customer 1 has half of the rows, some have none or an unknown one; product 7 is unknown
    fact = spark.range(0, 20_000, 1, 8).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 5 = 1 THEN NULL ELSE id END AS customer", "7 - id % 4 DIV 3 AS product")
    customers, products = spark.range(15_000).toDF("key"), spark.createDataFrame([(6,), (6,), (None,)], "key int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
        found = orphans(fact, [("customer", customers, "key"), ("product", products, "key")]).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    customer = {i: 1 if i % 2 == 0 else None if i % 5 == 1 else i for i in range(20_000)}
    assert sorted(r.id for r in found) == [i for i, c in customer.items() if i % 4 != 3 or c is None or c >= 15_000]
    assert max(sum(r.part == p for r in found) for p in {r.part for r in found}) < 20_000 / 4
