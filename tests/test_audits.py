"""Audit queries checked against exact brute-force counts."""

from __future__ import annotations

import pyarrow.parquet as pq

from strata import queries
from strata.plans import audits
from strata.schemas import BRONZE_TABLES


def test_bronze_profile_counts_exact_and_estimates_within_five_percent(spark, odd_dir):
    got = {(r["table_name"], r["column_name"]): r for r in queries.bronze_profile(spark, odd_dir).collect()}
    for table in BRONZE_TABLES:
        frame = pq.read_table(f"{odd_dir}/{table}.parquet").to_pandas()
        for column in frame.columns:
            r = got[(table, column)]
            values = frame[column]
            assert r["row_count"] == len(frame)
            assert r["null_count"] == int(values.isna().sum())
            text = values.dropna()
            blanks = int(text.map(lambda x: isinstance(x, str) and x.strip(" ") == "").sum())
            assert r["blank_count"] == blanks
            exact = text.map(str).nunique() if len(text) else 0
            assert abs(r["distinct_estimate"] - exact) <= 0.05 * exact


def test_profile_of_an_empty_table_has_every_column(spark):
    empty = spark.createDataFrame([], "a int, b string")
    rows = [tuple(r) for r in audits.column_profile("t", empty).orderBy("column_name").collect()]
    assert rows == [("t", "a", 0, 0, 0, 0.0), ("t", "b", 0, 0, 0, 0.0)]
