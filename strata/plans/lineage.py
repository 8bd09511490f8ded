"""Rows of the star schema traced back to the landed file lines that they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize
from strata.plans import gold, silver
from strata.schemas import BRONZE
from strata.sources import landing

#: The column that names a table's landed line.
SOURCE_LINE = {
    "crm_sales_details": "sales_line_id",
    "crm_prd_info": "product_line_id",
    "erp_px_cat_g1v2": "category_line_id",
    "crm_cust_info": "customer_line_id",
    "erp_cust_az12": "demographics_line_id",
    "erp_loc_a101": "location_line_id",
}


def fact_source_lines(lines: DataFrame) -> DataFrame:
    """One row for each row of the sales fact built on the landing log, with the ``line_id`` of each line behind it.

    The ids pass through the same cleansing and joins as the fact itself, so the rows are the
    fact's rows. An id is NULL where the order line matched nothing. Of equal raw rows of
    which the cleansing keeps one, or marks one as the current version, the one with the least
    id counts. The dimensions are written first, so that the planner knows their size.
    """

    def loaded(table: str) -> DataFrame:
        rows = landing.parse_kind(lines, table).filter("reason IS NULL")
        return rows.select(*BRONZE[table].names, F.col("line_id").alias(SOURCE_LINE[table]))

    def cleansed(table: str) -> DataFrame:
        return silver.JOBS[table](loaded(table), keep=[SOURCE_LINE[table]])

    # The last of equal versions is the current one, so their ids run backwards.
    versions = loaded("crm_prd_info").withColumn("backwards", -F.col("product_line_id"))
    products = gold.products_unkeyed(
        silver.crm_prd_info(versions, keep=["product_line_id"], order_last=["backwards"]),
        cleansed("erp_px_cat_g1v2"),
        keep=["product_line_id", "category_line_id"],
    )
    customers = gold.customers_unkeyed(
        cleansed("crm_cust_info"),
        cleansed("erp_cust_az12"),
        cleansed("erp_loc_a101"),
        keep=["customer_line_id", "demographics_line_id", "location_line_id"],
    )
    traced = gold.sales_with_dimensions(cleansed("crm_sales_details"), materialize(products), materialize(customers))
    return traced.select(*SOURCE_LINE.values(), "order_number", "sales_amount")
