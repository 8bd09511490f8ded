"""The gated silver load, on raw rows made up for the test."""

from __future__ import annotations

import datetime as dt

from strata.plans.gate import load_silver_if_sound
from strata.plans.load import load_silver, silver_tables
from strata.schemas import BRONZE

DAY = dt.date(2013, 5, 1)
SOUND = {
    "crm_cust_info": [(1, "CU1", "Ann", "Lee", "M", "F", DAY), (2, "CU2", " Bo ", "Ek", "S", "M", DAY)],
    "crm_prd_info": [(10, "AA-BB-P1", "Lamp", 5, "R", dt.datetime(2012, 7, 1), None), (11, "AA-BB-P1", "Lamp", 6, "R", dt.datetime(2013, 7, 1), None)],
    "crm_sales_details": [("SO1", "P1", 1, 20130501, 20130503, 20130510, 12, 2, 6), ("SO1", "P1", 2, 20130501, None, None, 0, 1, 6)],
    "erp_cust_az12": [("NASCU1", dt.date(1980, 1, 1), "F")],
    "erp_loc_a101": [("CU-1", "DE")],
    "erp_px_cat_g1v2": [("AA_BB", "Home", "Light", "Yes")],
}


def bronze(spark, **changed):
    return {name: spark.createDataFrame(changed.get(name, rows), BRONZE[name]) for name, rows in SOUND.items()}


def content(spark):
    return {name: sorted(map(repr, table.collect())) for name, table in silver_tables(spark).items()}


def test_sound_load_is_published(spark):
    results = load_silver_if_sound(spark, bronze(spark)).collect()
    assert len(results) == 10
    assert all(r.passed and r.published and r.bad_rows == 0 for r in results)
    assert {r.table_name: r.row_count for r in results}["silver.crm_sales_details"] == 2
    gated = content(spark)
    load_silver(spark, bronze(spark))
    assert content(spark) == gated


HARM = {
    "crm_cust_info": [(3, "CU3 ", "C", "D", "M", "F", DAY)],
    "crm_prd_info": [
        (10, "AA-BB-P2", "Cup", 1, "R", dt.datetime(2012, 7, 1), None),
        (None, "AA-BB-P3", "Cup ", -1, "R", dt.datetime(2012, 7, 1), None),
        (12, "AA-BB-P1", "Lamp", 5, "R", dt.datetime(2013, 7, 1), None),
    ],
    "crm_sales_details": [
        ("SO2", "P1", 1, 20130504, 20130503, None, 6, 1, 6), ("SO2", "P1", 1, None, None, None, None, None, 6),
        ("SO2", "P1", 1, None, None, None, None, None, 6),
    ],
    "erp_cust_az12": [("CU2", dt.date(1900, 1, 1), "M")],
    "erp_px_cat_g1v2": [("CC_DD", "Home ", "Light", "Yes")],
}
BAD_ROWS = {
    "dq_cust_id_null_or_dup": 0, "dq_cust_key_untrimmed": 1, "dq_prd_id_null_or_dup": 3, "dq_prd_nm_untrimmed": 1,
    "dq_prd_cost_null_or_negative": 1, "dq_prd_end_before_start": 1, "dq_sales_order_after_ship_or_due": 1,
    "dq_sales_measure_inconsistent": 2, "dq_birthdate_out_of_range": 1, "dq_px_cat_untrimmed": 1,
}


def test_bad_rows_keep_the_previous_load(spark):
    load_silver(spark, bronze(spark))
    before = content(spark)
    results = load_silver_if_sound(spark, bronze(spark, **{t: SOUND[t] + rows for t, rows in HARM.items()})).collect()
    assert {r.check_id: r.bad_rows for r in results} == BAD_ROWS
    assert {r.check_id for r in results if r.passed} == {"dq_cust_id_null_or_dup"}
    assert not any(r.published for r in results)
    assert content(spark) == before
    kept = spark.table("quality.silver_gate").filter("NOT published AND NOT passed")
    assert {r.check_id for r in kept.collect()} == set(BAD_ROWS) - {"dq_cust_id_null_or_dup"}


def test_share_of_bad_rows_can_be_allowed(spark):
    harmed = bronze(spark, crm_cust_info=[*SOUND["crm_cust_info"], (3, "CU3 ", "C", "D", "M", "F", DAY)])
    assert not load_silver_if_sound(spark, harmed, max_bad_share=0.3).first().published
    assert load_silver_if_sound(spark, harmed, max_bad_share=0.34).first().published
    assert len(content(spark)["crm_cust_info"]) == 3


def test_empty_tables_are_sound(spark):
    empty = bronze(spark, **dict.fromkeys(SOUND, []))
    assert load_silver_if_sound(spark, empty).first().published
    assert not any(content(spark).values())
