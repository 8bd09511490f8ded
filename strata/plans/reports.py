"""Sales reports over the star schema and the cleansed order lines.

All reports aggregate with partial (map-side) aggregation before any shuffle,
so a customer or product holding a large share of the lines reduces to one row
per task before the exchange. Reports on the fact take ``sales``, its rows with all
columns of both dimensions (:func:`strata.plans.gold.sales_with_dimensions`);
columns that a report doesn't use are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.materialize import materialize
TOP_PRODUCTS = 10


def _sum_bigint(c: str) -> F.Column:
    return F.sum(F.col(c).cast("bigint"))


def sales_by_category_month(sales: DataFrame) -> DataFrame:
    """Lines, orders, quantity and sales per product category and order month."""
    return sales.groupBy(
        "category", F.trunc("order_date", "month").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_number").alias("orders"),
        _sum_bigint("quantity").alias("quantity"),
        _sum_bigint("sales_amount").alias("sales_amount"),
    )


def customer_sales_summary(sales: DataFrame) -> DataFrame:
    """Orders, lines, quantity, sales and first/last order date per customer id."""
    return sales.groupBy("customer_id").agg(
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _sum_bigint("quantity").alias("quantity"),
        _sum_bigint("sales_amount").alias("sales_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_products_by_sales(sales: DataFrame, products: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` products with the highest total sales (ties by product key).
    The per-product totals are aggregated in parallel; only each task's top ``n``
    reach the final merge."""
    totals = (
        sales.filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.coalesce(_sum_bigint("sales_amount"), F.lit(0)).alias("sales_amount"),
            F.coalesce(_sum_bigint("quantity"), F.lit(0)).alias("quantity"),
        )
    )
    p = products.select("product_key", "product_number", "product_name", "category")
    top = totals.join(p, "product_key").orderBy(F.col("sales_amount").desc(), F.col("product_key").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("sales_amount").desc(), F.col("product_key").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "product_key", "product_number", "product_name", "category", "sales_amount", "quantity",
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """One row per order number (exact text): lines, customers, dates and totals."""
    return sales.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("sls_cust_id").alias("customers"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("last_ship_date"),
        _sum_bigint("sls_quantity").alias("quantity"),
        _sum_bigint("sls_sales").alias("sales_amount"),
    )


def sales_by_country_year(sales: DataFrame) -> DataFrame:
    """Customers, lines and sales per customer country, gender and order year."""
    return sales.groupBy("country", "gender", F.year("order_date").alias("order_year")).agg(
        F.countDistinct("customer_key").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        _sum_bigint("sales_amount").alias("sales_amount"),
    )


def distinct_customers_by_month_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct buying customers
    per order month; ``rsd`` is the sketch's relative standard deviation."""
    return sales.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("customers_estimate"),
    )


def product_versions_valid(products: DataFrame) -> DataFrame:
    """Product versions as disjoint validity ranges per product number.

    A version is valid from its start date to the day before the next version of
    the same product number starts (open-ended for the last one). Versions sharing
    a start date are ordered by product id, category id and cost, so at most one
    version is valid on any date and an order line matches at most one of them.
    Versions without a start date or product number are valid on no date.
    """
    w = Window.partitionBy("prd_key").orderBy(
        F.col("prd_start_dt").asc(),
        *[F.col(c).asc_nulls_last() for c in ("prd_id", "cat_id", "prd_cost")],
    )
    ranged = (
        products.filter(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull())
        .select("prd_key", "prd_id", "cat_id", "prd_cost", "prd_start_dt")
        .withColumn("valid_to", F.date_sub(F.lead("prd_start_dt").over(w), 1))
    )
    return ranged.filter(F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("prd_start_dt"))).drop("prd_id")


def sales_margin_by_category_month(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales, cost and margin per product category and order month.

    Each order line is costed with the product version valid on its order date (an
    as-of range join on the product number), not the current version, so a cost
    repair does not rewrite past margins. ``cost_amount`` is the version's cost
    times the line quantity; ``margin_amount`` sums sales minus that cost over the
    costed lines whose sales and quantity are known. Lines with no valid version
    keep one row with a NULL category. A category id listed more than once takes
    its smallest category name.

    The version table is written first, so that the planner knows its size. When it is
    too large to broadcast, the join is a sort-merge join on the product number with the
    date range as a condition, split for a product holding a large share of the lines.
    The aggregation combines map-side before its shuffle.
    """
    versions = materialize(product_versions_valid(products))
    names = categories.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("cat").alias("category"))
    v, k, s = versions.alias("v"), names.alias("k"), sales.alias("s")
    on_date = (
        (F.col("s.sls_prd_key") == F.col("v.prd_key"))
        & (F.col("s.sls_order_dt") >= F.col("v.prd_start_dt"))
        & (F.col("v.valid_to").isNull() | (F.col("s.sls_order_dt") <= F.col("v.valid_to")))
    )
    lines = s.join(v, on_date, "left").join(k, F.col("v.cat_id") == F.col("k.id"), "left")
    cost = F.col("v.prd_cost").cast("bigint") * F.col("s.sls_quantity").cast("bigint")
    return lines.groupBy(
        F.col("k.category").alias("category"), F.trunc("s.sls_order_dt", "month").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("v.prd_key")).alias("costed_lines"),
        F.sum(F.col("s.sls_quantity").cast("bigint")).alias("quantity"),
        F.sum(F.col("s.sls_sales").cast("bigint")).alias("sales_amount"),
        F.sum(cost).alias("cost_amount"),
        F.sum(F.col("s.sls_sales").cast("bigint") - cost).alias("margin_amount"),
    )


def customer_age_band_sales(sales: DataFrame) -> DataFrame:
    """Customers, lines and sales per ten years of the customers' age at the order date.

    A year of age is full once the order's month and day reach those of the birth date.
    Lines whose age isn't known, or whose order comes before the birth, have NULL as band.
    """
    def day(c: str) -> Column:
        return F.month(c) * 100 + F.dayofmonth(c)

    age = F.year("order_date") - F.year("birthdate") - (day("order_date") < day("birthdate")).cast("int")
    band = F.when(F.col("order_date") >= F.col("birthdate"), (F.floor(age / 10) * 10).cast("int"))
    return sales.groupBy(band.alias("age_from")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        _sum_bigint("sales_amount").alias("sales_amount"),
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again so many months later."""
    bought = materialize(
        sales.filter("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
        .select("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month"))
        .distinct()
    )
    first = bought.groupBy("sls_cust_id").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = bought.join(first, "sls_cust_id").groupBy("cohort_month", months).agg(F.count(F.lit(1)).alias("customers"))
    # All customers of a cohort bought in its first month.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", size).withColumn(
        "retention", F.col("customers") / F.col("cohort_customers")
    )


def product_price_history(bronze_sales: DataFrame) -> DataFrame:
    """The unit prices charged per product number and month, and how many lines owe theirs to the price repair."""
    raw = F.col("sls_price")
    lines = bronze_sales.select(
        F.col("sls_prd_key").alias("product_number"),
        F.trunc(C.yyyymmdd_to_date("sls_order_dt"), "month").alias("order_month"),
        C.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("price"),
        raw.alias("raw_price"),
    )
    return lines.groupBy("product_number", "order_month", "price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("price").eqNullSafe(F.col("raw_price"))).alias("repaired_lines"),
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Each two products that share an order, how many orders they share, and by what
    factor (``lift``) that exceeds what their own numbers of orders would give by chance."""
    baskets = materialize(
        sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).dropna().distinct()
    )
    each = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = baskets.agg(F.countDistinct("order").alias("all_orders"))
    a, b = baskets.withColumnRenamed("product", "product_a"), baskets.withColumnRenamed("product", "product_b")
    shared = a.join(b, "order").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return (
        shared.join(each.toDF("product_a", "orders_a"), "product_a")
        .join(each.toDF("product_b", "orders_b"), "product_b")
        .join(F.broadcast(all_orders))  # a single row
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders") * F.col("all_orders") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def sales_reconciliation_by_month(bronze_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly lines and sales in bronze, in silver and in the fact, to show what repairs
    and the fan-out of the joins changed."""
    lines = bronze_sales.groupBy(F.trunc(C.yyyymmdd_to_date("sls_order_dt"), "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_bigint("sls_sales").alias("bronze_sales"),
        F.sum(C.repaired_sales("sls_sales", "sls_quantity", "sls_price").cast("bigint")).alias("silver_sales"),
    )
    facts = fact.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("fact_lines"), _sum_bigint("sales_amount").alias("fact_sales")
    )
    both = lines.unionByName(facts, allowMissingColumns=True)
    sums = ["lines", "bronze_sales", "silver_sales", "fact_lines", "fact_sales"]
    return both.groupBy("order_month").agg(*[F.sum(c).alias(c) for c in sums])
