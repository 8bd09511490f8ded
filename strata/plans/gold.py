"""Silver -> gold star schema: customer dimension, product dimension, sales fact.

Dimensions are numbered with dense surrogate keys computed in parallel
(:func:`strata.operators.keys.dense_key`) and written once. The fact joins order
lines to both; the planner picks the joins from the size of the written files, and
lines of frequent keys such as the big reseller account are spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import NA
from strata.operators.joins import TASK_ROWS, frequent_values, spread_left_join
from strata.operators.keys import dense_key
from strata.operators.materialize import materialize


def customers_unkeyed(cust: DataFrame, demo: DataFrame, loc: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """CRM customers left-joined to ERP demographics and locations on the customer
    number; the ERP gender fills in where the CRM gender is 'n/a'. ``keep`` names extra
    columns of any of the three to pass through in front."""
    c, d, l = cust.alias("c"), demo.alias("d"), loc.alias("l")
    joined = c.join(d, F.col("c.cst_key") == F.col("d.cid"), "left").join(
        l, F.col("c.cst_key") == F.col("l.cid"), "left"
    )
    return joined.select(
        *keep,
        F.col("c.cst_id").alias("customer_id"),
        F.col("c.cst_key").alias("customer_number"),
        F.col("c.cst_firstname").alias("first_name"),
        F.col("c.cst_lastname").alias("last_name"),
        F.col("l.cntry").alias("country"),
        F.col("c.cst_marital_status").alias("marital_status"),
        F.when(F.col("c.cst_gndr") != NA, F.col("c.cst_gndr"))
        .otherwise(F.coalesce(F.col("d.gen"), F.lit(NA)))
        .alias("gender"),
        F.col("d.bdate").alias("birthdate"),
        F.col("c.cst_create_date").alias("create_date"),
    )


def products_unkeyed(prd: DataFrame, cat: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Current product versions (no end date) left-joined to their category. ``keep`` names
    extra columns of either to pass through in front."""
    p = prd.filter(F.col("prd_end_dt").isNull()).alias("p")
    k = cat.alias("k")
    joined = p.join(k, F.col("p.cat_id") == F.col("k.id"), "left")
    return joined.select(
        *keep,
        F.col("p.prd_id").alias("product_id"),
        F.col("p.prd_key").alias("product_number"),
        F.col("p.prd_nm").alias("product_name"),
        F.col("p.cat_id").alias("category_id"),
        F.col("k.cat").alias("category"),
        F.col("k.subcat").alias("subcategory"),
        F.col("k.maintenance").alias("maintenance"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("product_line"),
        F.col("p.prd_start_dt").alias("start_date"),
    )


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customer dimension with customer_key 1..N in customer_id order."""
    return dense_key(customers_unkeyed(cust, demo, loc), ["customer_id"], "customer_key")


def dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Product dimension with product_key 1..N by start date, then product number."""
    return dense_key(products_unkeyed(prd, cat), ["start_date", "product_number"], "product_key")


def sales_with_dimensions(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with all columns of their product and customer; unmatched lines
    keep one row with NULLs, repeated dimension rows multiply a line.

    One reseller or one product may have a tenth of all lines, so lines of frequent keys
    are spread over the tasks of both joins."""
    lines, frequent = frequent_values(sales, ["sls_prd_key", "sls_cust_id"])
    tasks = lines // TASK_ROWS
    if tasks <= int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        tasks = 0
    line = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]
    joined = spread_left_join(sales, products, "sls_prd_key", "product_number", frequent["sls_prd_key"], line)
    joined = spread_left_join(joined, customers, "sls_cust_id", "customer_id", frequent["sls_cust_id"], line, tasks)
    renamed = {
        "sls_ord_num": "order_number",
        "sls_order_dt": "order_date",
        "sls_ship_dt": "shipping_date",
        "sls_due_dt": "due_date",
        "sls_sales": "sales_amount",
        "sls_quantity": "quantity",
        "sls_price": "price",
    }
    return joined.withColumnsRenamed(renamed)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with the surrogate keys of their product and customer."""
    return sales_with_dimensions(sales, products, customers).select(
        "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
        "sales_amount", "quantity", "price",
    )


@dataclass
class StarSchema:
    """The three gold relations of one run."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def build_gold(
    silver: dict[str, DataFrame], save: Callable[[str, DataFrame], DataFrame] = lambda _, df: materialize(df)
) -> StarSchema:
    """Both dimensions and the fact from one set of silver DataFrames. ``save`` writes
    a dimension, given with its name, and reads it back."""
    customers = save(
        "dim_customers", dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    )
    products = save("dim_products", dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))
    return StarSchema(customers, products, fact_sales(silver["crm_sales_details"], products, customers))
