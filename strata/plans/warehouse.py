"""One run of the warehouse over a folder of raw tables: bronze as read, silver
as cleansed, gold as modelled, all from the same snapshot of the inputs.

Silver DataFrames are lazy; each gold dimension is written once per run, when
first used, and the fact is a lazy join on them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from strata.operators.materialize import materialize
from strata.plans.gold import StarSchema, dim_customers, dim_products, fact_sales, sales_with_dimensions
from strata.plans.silver import build_silver
from strata.sources.tables import read_all_bronze


class WarehouseRun:
    """Bronze, silver and gold of one run; ``as_of`` is the birth-date check date
    (today when None)."""

    def __init__(self, bronze: dict[str, DataFrame], as_of: Column | str | None = None):
        self.bronze = bronze
        self.as_of = as_of

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: Column | str | None = None) -> "WarehouseRun":
        return cls(read_all_bronze(spark, folder), as_of)

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return build_silver(self.bronze, self.as_of)

    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return materialize(dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))

    @cached_property
    def dim_products(self) -> DataFrame:
        return materialize(dim_products(self.silver["crm_prd_info"], self.silver["erp_px_cat_g1v2"]))

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact with all columns of both dimensions, for reports."""
        return sales_with_dimensions(self.silver["crm_sales_details"], self.dim_products, self.dim_customers)

    @cached_property
    def gold(self) -> StarSchema:
        """The star schema; a query on one dimension never builds the other."""
        products, customers = self.dim_products, self.dim_customers
        return StarSchema(customers, products, fact_sales(self.silver["crm_sales_details"], products, customers))
