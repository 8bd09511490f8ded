"""Small hand-worked cases of checks, reports and loads that no independent SQL covers."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import load, quality, reports
from strata.schemas import BRONZE, SILVER

DAY = dt.date(2013, 5, 1)


def sale(sales, quantity, price, order="SO1", customer=1, at=DAY, key="P1"):
    return (order, key, customer, at, at, at, sales, quantity, price)


def test_inconsistent_measures_are_listed_once_in_order(spark):
    rows = [sale(12, 2, 6), sale(13, 2, 6), sale(13, 2, 6), sale(None, 1, 1), sale(-4, 2, -2), sale(0, 0, 5), sale(5, None, 5)]
    found = quality.sales_measure_inconsistent(spark.createDataFrame(rows, SILVER["crm_sales_details"])).collect()
    assert [tuple(r) for r in found] == [(-4, 2, -2), (0, 0, 5), (5, None, 5), (13, 2, 6), (None, 1, 1)]


def test_long_text_is_refused_whole(spark):
    rows = {name: [] for name in BRONZE}
    rows["crm_cust_info"] = [(1, "CU1", "A" * 50, "L", "M", "F", DAY), (2, "CU2", "B" * 51, "L", "M", "F", DAY), (3, None, None, None, None, None, None)]
    tables = {name: spark.createDataFrame(r, BRONZE[name]) for name, r in rows.items()}
    for _ in range(2):  # a second load replaces the first
        counts = {(r.layer, r.table_name): (r.rows_loaded, r.rows_refused) for r in load.load_enforced(spark, tables).collect()}
        assert counts.pop(("bronze", "crm_cust_info")) == (2, 1)
        assert counts.pop(("silver", "crm_cust_info")) == (2, 0)
        assert set(counts.values()) == {(0, 0)}
    assert [r.cst_id for r in spark.table("enforced_bronze.refused_crm_cust_info").collect()] == [2]
    with pytest.raises(Exception, match="(?i)length"):
        tables["crm_cust_info"].write.insertInto("enforced_bronze.crm_cust_info")


def test_products_bought_together(spark):
    rows = [sale(1, 1, 1, o, 1, DAY, k) for o, k in [("A", "P"), ("A", "Q"), ("A", "Q"), ("B", "P"), ("B", "Q"), ("C", "P"), ("C", "R")]]
    found = reports.products_bought_together(spark.createDataFrame(rows, SILVER["crm_sales_details"])).collect()
    assert sorted(map(tuple, found)) == [("P", "Q", 2, 3, 2, 1.0), ("P", "R", 1, 3, 1, 1.0)]
