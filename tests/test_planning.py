"""Customer scores and demand forecasts on made-up order lines."""

from __future__ import annotations

import datetime as dt
import random

from strata import queries
from strata.plans.planning import customer_value_scores, product_demand_forecast

D = dt.date
LINES = "sls_cust_id bigint, sls_ord_num string, sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"


def test_scores_count_customers_that_do_worse(spark):
    draw = random.Random(4)
    rows = [(c, f"o{draw.randint(1, 4)}", "p", D(2014, 1, 1 + draw.randint(0, 6)), draw.choice([None, 5, 5, 9]), 1) for c in range(40) for _ in range(c % 4 + 1)]
    rows += [(None, "o", "p", D(2014, 1, 1), 5, 1), (1, "x", "p", None, 900, 1)]
    scored = customer_value_scores(spark.createDataFrame(rows, LINES)).collect()
    assert len(scored) == 40
    for value, score in [("last_order_date", "recency_score"), ("orders", "orders_score"), ("sales_amount", "sales_score")]:
        for r in scored:
            assert r[score] == 1 + 5 * sum(o[value] < r[value] for o in scored) // 40
    assert customer_value_scores(spark.createDataFrame([], LINES)).count() == 0
    one = customer_value_scores(spark.createDataFrame(rows[:1], LINES)).first()
    assert (one.recency_score, one.orders_score, one.sales_score) == (1, 1, 1)


def test_forecast_of_steady_and_new_products(spark):
    months = [D(2012 + m // 12, m % 12 + 1, 15) for m in range(36)]
    rows = [(1, "o", "steady", m, 1, 6) for m in months] + [(1, "o", "new", months[-1], 1, 50), (1, "o", None, months[0], 1, 9)]
    found = {(r.product_number, r.month): r for r in product_demand_forecast(spark.createDataFrame(rows, LINES)).collect()}
    assert len(found) == 12
    known = found["steady", D(2014, 12, 1)]
    assert (known.last_year, known.actual, round(known.forecast, 6)) == (6, 6, 6)
    assert found["steady", D(2015, 3, 1)].actual is None and found["steady", D(2015, 3, 1)].last_year == 6
    assert found["new", D(2014, 12, 1)].forecast == 0 and found["new", D(2015, 1, 1)].forecast > 0
    assert product_demand_forecast(spark.createDataFrame([], LINES)).count() == 0


def test_checked_months_stay_unseen_and_beat_last_year(spark, small_dir):
    sales = queries.silver_crm_sales_details(spark, small_dir)
    found = product_demand_forecast(sales).toPandas()
    checked = found[found.actual.notna()]
    assert (checked.forecast - checked.actual).abs().sum() < (checked.last_year - checked.actual).abs().sum()
    first = str(checked.month.min())
    other = sales.selectExpr("* EXCEPT (sls_quantity)", f"IF(sls_order_dt >= '{first}', 77, sls_quantity) AS sls_quantity")
    again = product_demand_forecast(other).toPandas()
    both = checked.merge(again, on=["product_number", "month"])
    assert len(both) == len(checked) and (both.forecast_x == both.forecast_y).all()
