"""Truth tables for the cleansing expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_yyyymmdd_to_date(spark):
    values = [20101229, None, 0, 2010122, -2010122, 20101329, 99999999, 20120229, 20110229, 19000101, 123]
    got = one_column(spark, values, "int", C.yyyymmdd_to_date)
    assert got == [
        dt.date(2010, 12, 29), None, None, None, None, None, None, dt.date(2012, 2, 29), None, dt.date(1900, 1, 1), None,
    ]


def test_date_rejection_reason(spark):
    values = [20101229, None, 0, 2010122, -2010122, 20101329]
    got = one_column(spark, values, "int", C.date_rejection_reason)
    assert got == [None, None, "zero", "length", "invalid_date", "invalid_date"]


# (sales, quantity, price) -> (sales', price'): the repair reads raw inputs only.
REPAIRS = [
    ((100, 2, 50), (100, 50)),
    ((None, 2, 50), (100, 50)),
    ((0, 2, 50), (100, 50)),
    ((-100, 2, 50), (100, 50)),
    ((90, 2, 50), (100, 50)),
    ((100, 2, -50), (100, 50)),
    ((100, 2, None), (100, 50)),
    ((100, 2, 0), (0, 50)),
    ((None, 2, None), (None, None)),
    ((90, 2, -50), (100, 45)),
    ((101, 2, None), (101, 50)),
    ((100, None, 50), (100, 50)),
    ((100, None, None), (100, None)),
    ((None, None, 50), (None, 50)),
    ((-100, 2, 0), (0, -50)),
    ((0, 2, 0), (0, 0)),
    ((-7, 2, None), (None, -3)),
]


def test_sales_and_price_repair(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "s int, q int, p int")
    got = df.select(
        C.repaired_sales("s", "q", "p").alias("s2"), C.repaired_price("s", "q", "p").alias("p2")
    ).collect()
    assert [tuple(r) for r in got] == [r[1] for r in REPAIRS]


def test_price_from_zero_quantity_raises(spark):
    df = spark.createDataFrame([(10, 0, None)], "s int, q int, p int")
    with pytest.raises(Exception):
        df.select(C.repaired_price("s", "q", "p")).collect()


def test_code_maps(spark):
    values = ["M", " m ", "s", "S\t", "", None, "D", "Married"]
    assert one_column(spark, values, "string", lambda c: C.code_map(c, C.MARITAL_STATUS)) == [
        "Married", "Married", "Single", "n/a", "n/a", "n/a", "n/a", "n/a",
    ]
    genders = ["f", " FEMALE", "Male ", "m", "X", "", None, "female"]
    assert one_column(spark, genders, "string", lambda c: C.code_map(c, C.ERP_GENDER)) == [
        "Female", "Female", "Male", "Male", "n/a", "n/a", "n/a", "Female",
    ]
    lines = ["M ", "r", "S", "t ", "", None, "X"]
    assert one_column(spark, lines, "string", lambda c: C.code_map(c, C.PRODUCT_LINE)) == [
        "Mountain", "Road", "other_Sales", "Touring", "n/a", "n/a", "n/a",
    ]


def test_country_passes_other_text_through_unchanged(spark):
    values = ["DE", " de ", "US", "usa ", "", "   ", None, " France ", "Germnay"]
    assert one_column(spark, values, "string", C.decode_country) == [
        "Germany", "Germany", "United States", "United States", "n/a", "n/a", "n/a", " France ", "Germnay",
    ]


def test_key_split(spark):
    keys = ["CO-RF-FR-R92B-58", "AC-HE", "AC-HE-H", None, "BI-RB-BK-R93R-62"]
    assert one_column(spark, keys, "string", C.category_of_key) == ["CO_RF", "AC_HE", "AC_HE", None, "BI_RB"]
    assert one_column(spark, keys, "string", C.product_of_key) == ["FR-R92B-58", "", "H", None, "BK-R93R-62"]


def test_prefix_strip_is_case_sensitive(spark):
    values = ["NASAW00011000", "nasAW00011000", "AW00011000", "NAS", None]
    assert one_column(spark, values, "string", lambda c: C.strip_prefix(c, "NAS")) == [
        "AW00011000", "nasAW00011000", "AW00011000", "", None,
    ]


def test_trim_keeps_tabs(spark):
    assert one_column(spark, ["  a b  ", "\ta\t", None], "string", C.strip_spaces) == ["a b", "\ta\t", None]


def test_future_dates_become_null(spark):
    values = [dt.date(2020, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]
    got = one_column(spark, values, "date", lambda c: C.null_if_after(c, F.lit("2024-01-01").cast("date")))
    assert got == [dt.date(2020, 1, 1), dt.date(2024, 1, 1), None, None]
