"""Table-writing jobs and the streaming ingest: restarts, replays and publishing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from strata.plans import load
from strata.plans.layers import Layer
from strata.plans.silver import latest_customer_records
from strata.schemas import BRONZE_TABLES, GOLD_TABLES, LOAD_TS_COLUMN, SILVER, SILVER_TABLES
from strata.sources.tables import read_all_bronze, read_bronze, read_extract_lines
from strata.streaming.sales import (
    batch_writer,
    cleanse_landed_sales,
    read_quarantine,
    read_silver_sales,
    start_sales_stream,
)


def fresh(scratch: str, name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_restart_and_replay_give_each_line_once(spark, scratch, small_dir):
    run = fresh(scratch, "stream")
    landing_dir, silver, quarantine, ckpt = (os.path.join(run, p) for p in ("landing", "silver", "quarantine", "ckpt"))
    lines = read_extract_lines(spark, small_dir)
    deliveries = sorted(r[0] for r in lines.select("delivery_id").distinct().collect())
    half = deliveries[len(deliveries) // 2]
    # later deliveries land first, so the stream sees them out of order
    for wave in (lines.filter(F.col("delivery_id") >= half), lines.filter(F.col("delivery_id") < half)):
        wave.write.mode("append").parquet(landing_dir)
        start_sales_stream(spark, landing_dir, silver, quarantine, ckpt, max_files_per_trigger=1, available_now=True).awaitTermination()
    expected_silver, expected_rejects = cleanse_landed_sales(lines)
    assert rows(read_silver_sales(spark, silver)) == rows(expected_silver)
    assert rows(read_quarantine(spark, quarantine)) == rows(expected_rejects)

    # a replayed batch overwrites its own output instead of adding to it
    replay_silver, replay_quarantine = os.path.join(run, "replay_silver"), os.path.join(run, "replay_quarantine")
    write = batch_writer(replay_silver, replay_quarantine)
    write(lines, 5)
    write(lines, 5)
    assert rows(read_silver_sales(spark, replay_silver)) == rows(expected_silver)
    assert rows(read_quarantine(spark, replay_quarantine)) == rows(expected_rejects)


def _silver_content(spark):
    return {n: rows(t) for n, t in load.silver_tables(spark).items()}


def _runs(spark, layer, tables):
    return {tuple(r["runs"]) for r in spark.table(f"{layer}.current_runs").filter(F.col("table_name").isin(tables)).collect()}


def test_silver_restart_equals_one_uninterrupted_load(spark, small_dir):
    bronze = read_all_bronze(spark, small_dir)
    load.load_silver(spark, bronze)
    expected = _silver_content(spark)
    load.load_silver(spark, {n: t.limit(0) for n, t in bronze.items()})
    emptied = _silver_content(spark)
    assert not any(emptied.values())

    layer = load.silver_layer(spark)
    load.write_silver(layer, layer.new_run(), bronze, SILVER_TABLES[:3], dt.datetime(2025, 1, 1))
    assert _silver_content(spark) == emptied  # written, not published
    load.load_silver(spark, bronze)
    assert _silver_content(spark) == expected


def test_failed_load_keeps_previous_silver(spark, small_dir, monkeypatch):
    bronze = read_all_bronze(spark, small_dir)
    audit = load.load_silver(spark, bronze)
    before = _silver_content(spark)
    assert {r["table_name"] for r in audit.collect()} == {f"silver.{n}" for n in SILVER_TABLES}
    assert spark.table("silver.crm_cust_info").select(LOAD_TS_COLUMN).distinct().count() == 1

    broken = dict(bronze)
    broken["crm_sales_details"] = bronze["crm_sales_details"].withColumn("sls_order_dt", F.raise_error("stop").cast("int"))
    with pytest.raises(RuntimeError, match="silver.crm_sales_details"):
        load.load_silver(spark, broken)
    assert _silver_content(spark) == before

    def stop(*args, **options):
        raise OSError("stopped while publishing")

    monkeypatch.setattr(Layer, "publish", stop)
    with pytest.raises(OSError):
        load.load_silver(spark, {n: t.limit(0) for n, t in bronze.items()})
    assert _silver_content(spark) == before


def test_loads_at_the_same_time_both_finish(spark, small_dir):
    bronze = read_all_bronze(spark, small_dir)
    load.load_silver(spark, bronze)
    expected = _silver_content(spark)
    with ThreadPoolExecutor(2) as pool:
        done = [pool.submit(load.load_silver, spark, bronze) for _ in range(2)]
        assert [d.result().count() for d in done] == [6, 6]
    assert _silver_content(spark) == expected
    assert len(_runs(spark, "silver", SILVER_TABLES)) == 1


def test_gold_relations_come_from_one_run(spark, small_dir):
    load.load_silver(spark, read_all_bronze(spark, small_dir))
    silver = load.silver_tables(spark)
    counts = {r["relation_name"]: r["row_count"] for r in load.publish_gold(spark, silver).collect()}
    assert counts == {f"gold.{n}": spark.table(f"gold.{n}").count() for n in GOLD_TABLES}
    before = _runs(spark, "gold", GOLD_TABLES)
    assert len(before) == 1

    broken = silver | {"crm_sales_details": silver["crm_sales_details"].withColumn("sls_ord_num", F.raise_error("stop").cast("string"))}
    with pytest.raises(Exception, match="stop"):
        load.publish_gold(spark, broken)
    assert _runs(spark, "gold", GOLD_TABLES) == before


def test_gold_rows_are_counted_without_reading_them_again(spark, monkeypatch):
    customers = [(n, f"K{n}", None, None, "n/a", "n/a", None) for n in (1, 2, None)]
    products = [(1, "AA", "P1", None, 0, "n/a", None, None), (2, None, None, None, 0, "n/a", None, None)]
    lines = [("A", "P1", 1, None, None, None, 1, 1, 1)] * 2 + [(None, None, None, None, None, None, None, None, None), ("B", "P9", 9, None, None, None, 1, 1, 1)]
    filled = {n: spark.createDataFrame({"crm_cust_info": customers, "crm_prd_info": products, "crm_sales_details": lines}.get(n, []), SILVER[n]) for n in SILVER_TABLES}
    written, unreadable = Layer.written, spark.range(1).filter(F.raise_error(F.lit("read again")).isNull())
    monkeypatch.setattr(Layer, "written", lambda self, run, table: unreadable if table == "fact_sales" else written(self, run, table))
    for silver, expected in ((filled, [3, 2, 4]), ({n: t.limit(0) for n, t in filled.items()}, [0, 0, 0])):
        found = rows(load.publish_gold(spark, silver))
        assert found == [(f"gold.{n}", k) for n, k in zip(["dim_customers", "dim_products", "fact_sales"], expected)]
        assert [spark.table(name).count() for name, _ in found] == expected


def test_bronze_truncate_keeps_definitions(spark, small_dir):
    load.load_bronze_from_tables(spark, read_all_bronze(spark, small_dir))
    assert spark.table("bronze.crm_sales_details").count() > 0
    report = {r["table_name"]: (r["row_count"], r["column_count"]) for r in load.truncate_bronze(spark).collect()}
    assert report["bronze.crm_sales_details"] == (0, 9)
    assert all(n == 0 for n, _ in report.values())


def test_landed_lines_are_added_once(spark, small_dir):
    lines = read_extract_lines(spark, small_dir)
    load.load_bronze_from_lines(spark, lines.limit(0))
    for _ in range(2):
        for name in BRONZE_TABLES:
            load.append_landed_lines(spark, lines, name)
        load.append_rejects(spark, lines)
    added = {n: rows(spark.table(f"bronze.{n}")) for n in [*BRONZE_TABLES, load.REJECTS]}
    load.load_bronze_from_lines(spark, lines)
    assert {n: rows(spark.table(f"bronze.{n}")) for n in added} == added
    assert all(added.values())


def test_customer_merge_is_idempotent_and_order_free(spark, small_dir):
    raw = read_bronze(spark, small_dir, "crm_cust_info")
    a, b = raw.randomSplit([0.5, 0.5], seed=11)
    one_pass = latest_customer_records(raw)
    ab = load.merge_customers(latest_customer_records(a), b)
    ba = load.merge_customers(latest_customer_records(b), a)
    assert rows(ab) == rows(one_pass) == rows(ba)
    assert rows(load.merge_customers(ab, b)) == rows(one_pass)


def test_customer_merges_build_on_what_is_stored(spark, small_dir):
    raw = read_bronze(spark, small_dir, "crm_cust_info")
    a, b = raw.randomSplit([0.5, 0.5], seed=12)
    expected = rows(load.replace_customers(spark, raw))
    load.replace_customers(spark, a)
    assert rows(load.upsert_customers(spark, b)) == expected
    assert rows(spark.table("silver.crm_cust_info").drop(LOAD_TS_COLUMN)) == expected


def test_customer_keys_never_change(spark):
    columns = "cst_id bigint, delivered_at timestamp_ntz, delivery_id bigint"
    day = [dt.datetime(2025, 1, d) for d in (1, 2)]
    first, second = [(30, day[0], 1), (20, day[0], 1), (None, day[0], 1)], [(10, day[1], 2), (20, day[1], 2), (40, day[1], 2)]
    expected = [(10, 3, 2), (20, 1, 1), (30, 2, 1), (40, 4, 2)]
    load.add_customer_keys(spark, spark.createDataFrame(first, columns), first_load=True)
    for _ in range(2):
        assert rows(load.add_customer_keys(spark, spark.createDataFrame(second, columns))) == expected
    together = load.add_customer_keys(spark, spark.createDataFrame(first + second, columns), first_load=True)
    assert rows(together) == expected


def test_quality_summary_is_recorded_and_failures_signalled(spark):
    summary = spark.createDataFrame([("a", 0, True), ("b", 3, False)], "check_id string, bad_rows bigint, passed boolean")
    assert rows(load.record_quality(spark, summary)) == [("a", 0, True), ("b", 3, False)]
    with pytest.raises(load.QualityCheckFailed) as failed:
        load.record_quality(spark, summary, strict=True)
    assert failed.value.failed == ["b"]
    assert spark.table("quality.summary").select("run_id").distinct().count() == 2


def test_partitioned_fact_reads_back_exactly(spark, small_dir):
    from strata.plans.warehouse import WarehouseRun

    fact = WarehouseRun.from_folder(spark, small_dir).gold.fact_sales
    counts = {r["order_year"]: r["row_count"] for r in load.write_fact_by_year(spark, fact).collect()}
    expected = {}
    for r in fact.collect():
        y = r["order_date"].year if r["order_date"] else None
        expected[y] = expected.get(y, 0) + 1
    assert counts == expected
    load.write_fact_by_year(spark, fact)  # replaces the first, adds nothing to it
    back = spark.table("gold.fact_sales_by_year")
    assert rows(back.drop("order_year").select(*fact.columns)) == rows(fact)


def test_archives_in_the_same_second_both_survive(spark, small_dir):
    bronze = read_all_bronze(spark, small_dir)
    reports = [load.archive_bronze(spark, bronze).collect() for _ in range(2)]
    assert reports[0][0]["load_id"] != reports[1][0]["load_id"]
    for name, table in bronze.items():
        kept = dict(spark.table(f"bronze_history.{name}").groupBy("load_id").count().collect())
        assert kept == {report[0]["load_id"]: table.count() for report in reports}
