"""Whom to address and what to restock: customer scores and a demand forecast from cleansed order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize
from strata.operators.ranking import group_cutoffs

SCORES = 5
#: Months of history behind a forecast: two years, so that each calendar month counts twice.
HISTORY = 24
#: Months forecast ahead, and months at the end of the data for which forecasts are checked.
AHEAD = 3


def customer_value_scores(sales: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer buys, each with a score from 1 to 5.

    A score is 1 plus the number of fifths of all customers that do strictly worse, so equal
    customers get equal scores. Lines without customer or order date don't count.
    """
    customers = materialize(
        sales.filter("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.max("sls_order_dt").alias("last_order_date"),
            F.countDistinct("sls_ord_num").alias("orders"),
            F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0)).alias("sales_amount"),
        )
    )
    measures = {"recency": F.unix_date("last_order_date").cast("bigint"), "orders": F.col("orders"), "sales": F.col("sales_amount")}
    listed = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])
    cutoffs = group_cutoffs(customers.select(F.inline(listed)), SCORES)

    def score(name: str) -> Column:
        passed = [(measures[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, [])]
        return sum(passed, F.lit(1)).alias(f"{name}_score")

    return customers.select("*", *map(score, measures))


def product_demand_forecast(sales: DataFrame) -> DataFrame:
    """Units that each product sells per month: the last three months as a check, and the next three.

    A forecast is the product's mean monthly demand over the last two years, or since its first
    order if that is later, times the season: what all products sold in the same calendar month,
    compared with the mean month. The forecasts of the last three months are made without these
    months. ``last_year`` has the demand twelve months earlier, for comparison.

    Lines without product or order date don't count. Products without earlier orders get 0.
    """
    month = (F.year("sls_order_dt") * 12 + F.month("sls_order_dt") - 1).alias("month")
    demand = materialize(
        sales.filter("sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL")
        .groupBy(F.col("sls_prd_key").alias("product_number"), month)
        .agg(F.coalesce(F.sum(F.col("sls_quantity").cast("bigint")), F.lit(0)).alias("units"))
    )
    totals = {r.month: r.units for r in demand.groupBy("month").agg(F.sum("units").alias("units")).collect()}  # a row per month
    last = max(totals, default=0)

    def season(target: int, known: int) -> float:
        months = [m for m in totals if known - HISTORY < m <= known]
        same = [totals[m] for m in months if (target - m) % 12 == 0]
        mean = sum(totals[m] for m in months) / max(len(months), 1)
        return max(sum(same) / len(same) / mean, 0.0) if same and mean > 0 else 1.0

    def units(first: int, until: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("month").between(first, until), F.col("units"))), F.lit(0))

    def mean_month(known: int) -> Column:
        months = F.greatest(F.least(known + 1 - F.min("month"), F.lit(HISTORY)), F.lit(1))
        return F.greatest(units(known - HISTORY + 1, known) / months, F.lit(0.0))

    targets = []
    for target in range(last - AHEAD + 1, last + AHEAD + 1):
        known = last - AHEAD if target <= last else last
        actual = units(target, target) if target <= last else F.lit(None).cast("bigint")
        targets.append(
            F.struct(
                F.make_date(F.lit(target // 12), F.lit(target % 12 + 1), F.lit(1)).alias("month"),
                units(target - 12, target - 12).alias("last_year"),
                actual.alias("actual"),
                (mean_month(known) * season(target, known)).alias("forecast"),
            )
        )
    return demand.groupBy("product_number").agg(F.array(*targets).alias("months")).select("product_number", F.inline("months"))
