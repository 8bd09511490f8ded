"""Streams over landed files in several batches: any order, re-sent files, restarts, batches that bring nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans.silver import crm_cust_info, crm_sales_details
from strata.schemas import BRONZE
from strata.sources import landing
from strata.sources.tables import read_extract_lines
from strata.streaming import customers, sales


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return read_extract_lines(spark, small_dir).persist()


def waves(lines):
    """Batches of whole files: later ones first, one file of another kind alone, and a file of each kind sent again alone."""
    files = [r for r in lines.select("delivery_id", "file_name").distinct().orderBy(F.desc("delivery_id")).collect()]
    other = next(f for f in files if "PX_CAT" in f.file_name)
    sent_again = [next(f for f in files if kind in f.file_name) for kind in ("sales_details", "cust_info")]
    rest = [f.delivery_id for f in files if f != other]
    half = len(rest) // 2
    for ids in ([other.delivery_id], rest[:half], rest[half:]):
        yield lines.filter(F.col("delivery_id").isin(ids))
    for f in sent_again:
        yield lines.filter(F.col("delivery_id") == f.delivery_id).withColumn("delivery_id", F.col("delivery_id") + 10_000)


def rows(df):
    return sorted(map(repr, df.collect()))


def run_in_waves(spark, scratch, lines, start):
    """Land the waves one by one; each is a new run of the stream, which goes on from the last one's progress."""
    home = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    for wave in waves(lines):
        wave.coalesce(1).write.mode("append").parquet(os.path.join(home, "landing"))
        start(home, max_files_per_trigger=1, available_now=True).awaitTermination()
    return home, spark.read.parquet(os.path.join(home, "landing"))


def test_latest_customers(spark, scratch, lines):
    home, landed = run_in_waves(
        spark, scratch, lines, lambda h, **o: customers.start_latest_customers(spark, f"{h}/landing", f"{h}/customers", f"{h}/progress", **o)
    )
    expected = crm_cust_info(landing.ingest(landed, "crm_cust_info").select(*BRONZE["crm_cust_info"].names))
    assert rows(customers.read_latest_customers(spark, f"{home}/customers")) == rows(expected)


def test_sales_wait_for_their_customers(spark, scratch, lines):
    home, landed = run_in_waves(
        spark, scratch, lines,
        lambda h, **o: customers.start_matched_sales(spark, f"{h}/landing", f"{h}/lines", f"{h}/customers", f"{h}/progress", **o),
    )
    found = customers.read_matched_sales(spark, f"{home}/lines", f"{home}/customers").collect()
    expected_lines, _ = sales.cleanse_landed_sales(landed)
    assert sorted(repr(tuple(r)[:-2]) for r in found) == sorted(repr(tuple(r)) for r in expected_lines.collect())
    arrived = dict(landed.select("delivery_id", "delivered_at").distinct().collect())
    first: dict = {}
    for r in landing.ingest(landed, "crm_cust_info").collect():
        key = (arrived[r.delivery_id], r.delivery_id, r.line_number)
        first[r.cst_id] = min(first.get(r.cst_id, (key, r.cst_key)), (key, r.cst_key), key=lambda x: x[0])
    for r in found:
        at, number = first.get(r.sls_cust_id, (None, None)) if r.sls_cust_id is not None else (None, None)
        assert (r.customer_number, r.matched_at) == (number, at and max(at[0], arrived[r.delivery_id]))
    assert {r.matched_at is None for r in found} == {True, False}


def test_monthly_totals(spark, scratch, lines):
    home, landed = run_in_waves(
        spark, scratch, lines, lambda h, **o: sales.start_stream(spark, f"{h}/landing", sales.totals_writer(f"{h}/lines", f"{h}/totals"), f"{h}/progress", **o)
    )
    distinct = landing.ingest(landed, "crm_sales_details").select(*BRONZE["crm_sales_details"].names).distinct()
    expected = crm_sales_details(distinct).groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("quantity"), F.sum("sls_sales").alias("sales_amount")
    )
    assert rows(sales.read_totals(spark, f"{home}/totals")) == rows(expected)
