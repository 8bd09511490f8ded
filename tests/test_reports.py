"""Margin report checked on small hand-built rows against hand-computed results."""

from __future__ import annotations

import datetime as dt

from strata.plans import reports

D = dt.date

PRODUCTS = "prd_id long, cat_id string, prd_key string, prd_cost int, prd_start_dt date"
SALES = "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"
CATEGORIES = "id string, cat string"


def test_margin_uses_the_version_valid_on_the_order_date(spark):
    products = spark.createDataFrame(
        [
            # Cost repair: 10 until the end of January, 12 from February on.
            (1, "AC_BR", "P1", 10, D(2020, 1, 1)),
            (2, "AC_BR", "P1", 12, D(2020, 2, 1)),
            # Two versions starting the same day: the larger product id wins.
            (3, "AC_HE", "P2", 5, D(2020, 1, 1)),
            (4, "AC_HE", "P2", 7, D(2020, 1, 1)),
            # No start date: valid on no date.
            (5, "AC_HE", "P3", 1, None),
            # Category id missing from the category table.
            (6, "XX_YY", "P4", 2, D(2019, 1, 1)),
        ],
        PRODUCTS,
    )
    categories = spark.createDataFrame(
        [("AC_BR", "Bikes"), ("AC_BR", "Accessories"), ("AC_HE", "Helmets"), (None, "Loose")], CATEGORIES
    )
    sales = spark.createDataFrame(
        [
            ("P1", D(2020, 1, 31), 100, 2),  # cost 10
            ("P1", D(2020, 2, 1), 100, 2),  # cost 12
            ("P1", D(2020, 2, 1), 100, 2),  # repeated line counts twice
            ("P1", D(2019, 12, 31), 50, 1),  # before the first version
            ("P2", D(2020, 1, 15), 30, 3),  # cost 7
            ("P2", D(2020, 1, 15), None, 3),  # unknown sales: costed, no margin
            ("P3", D(2020, 1, 15), 9, 1),
            ("P4", D(2020, 1, 15), 8, 2),  # costed, category unknown
            ("P9", D(2020, 1, 15), 4, 1),  # unknown product
            ("P1", None, 6, 1),  # no order date
        ],
        SALES,
    )
    got = reports.sales_margin_by_category_month(sales, products, categories)
    assert got.columns == [
        "category", "order_month", "lines", "costed_lines", "quantity", "sales_amount", "cost_amount", "margin_amount",
    ]
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    expected = sorted(
        [
            ("Accessories", D(2020, 1, 1), 1, 1, 2, 100, 20, 80),
            ("Accessories", D(2020, 2, 1), 2, 2, 4, 200, 48, 152),
            ("Helmets", D(2020, 1, 1), 2, 2, 6, 30, 42, 9),
            (None, D(2019, 12, 1), 1, 0, 1, 50, None, None),
            (None, D(2020, 1, 1), 3, 1, 4, 21, 4, 4),
            (None, None, 1, 0, 1, 6, None, None),
        ],
        key=repr,
    )
    assert rows == expected
