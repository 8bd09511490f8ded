"""Bronze -> silver cleansing jobs, one pure function per table.

Each function takes the bronze DataFrame and returns the silver rows without
the load timestamp column, which the load adds (see :mod:`strata.plans.load`).
All six are narrow (map-only) except customers, which aggregates once by
customer id, and products, which windows by product key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.history import keep_latest, version_end_date


#: Of records created on the same day, the one with the least of these values counts.
CUSTOMER_TIE_BREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"]


def latest_customer_records(bronze: DataFrame) -> DataFrame:
    """The latest raw record per customer id (NULL creation date wins); NULL ids go."""
    return keep_latest(
        bronze.filter(F.col("cst_id").isNotNull()), "cst_id", "cst_create_date", CUSTOMER_TIE_BREAK
    )


def cleansed_customers(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw customer records with trimmed names and decoded marital status and gender."""
    return records.select(
        *keep,
        "cst_id",
        "cst_key",
        C.strip_spaces("cst_firstname").alias("cst_firstname"),
        C.strip_spaces("cst_lastname").alias("cst_lastname"),
        C.code_map("cst_material_status", C.MARITAL_STATUS).alias("cst_marital_status"),
        C.code_map("cst_gndr", C.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )


def crm_cust_info(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The latest record per customer, cleansed."""
    return cleansed_customers(latest_customer_records(bronze), keep)


def customer_versions(bronze: DataFrame) -> DataFrame:
    """Every distinct state of a customer's record with the dates between which it held.

    Of records created on the same day (or without a date, which come last) the one that
    the latest-record rule prefers counts. Records that follow each other with equal
    number, names and codes form one version.
    """
    state = ["customer_number", "first_name", "last_name", "marital_status", "gender"]
    on_day = Window.partitionBy("cst_id", "cst_create_date").orderBy(*[F.asc_nulls_last(c) for c in CUSTOMER_TIE_BREAK])
    daily = bronze.filter("cst_id IS NOT NULL").withColumn("rank", F.row_number().over(on_day)).filter("rank = 1")
    records = cleansed_customers(daily).toDF("customer_id", *state, "valid_from")
    history = Window.partitionBy("customer_id").orderBy(F.asc_nulls_last("valid_from"))
    now, before = F.struct(*state), F.lag(F.struct(*state)).over(history)
    changed = records.withColumn("changed", before.isNull() | (before != now)).filter("changed")
    following = F.lead(F.struct("valid_from")).over(history)
    return changed.select(
        "customer_id", F.row_number().over(history).alias("version"), *state, "valid_from",
        F.date_sub(following.valid_from, 1).alias("valid_to"), following.isNull().alias("is_current"),
    )


def crm_prd_info(
    bronze: DataFrame, group: Sequence[str] = ("prd_key",), keep: Sequence[str] = (), order_last: Sequence[str] = ()
) -> DataFrame:
    """Split the composite key into category id and product number, default the cost
    to 0, decode the product line, and end each version the day before the next
    version of the same full source key starts. The source end date is ignored.
    ``group`` names the columns that the versions of one product share, ``keep`` extra
    columns to pass through in front, and ``order_last`` columns that order equal versions."""
    ended = version_end_date(
        bronze,
        group=group,
        start="prd_start_dt",
        order_after=["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt", *order_last],
        out="_end",
    )
    return ended.select(
        *keep,
        "prd_id",
        C.category_of_key("prd_key").alias("cat_id"),
        C.product_of_key("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.code_map("prd_line", C.PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
    )


def crm_sales_details(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """yyyymmdd integers to dates, recompute invalid sales amounts, derive missing or
    non-positive prices from the raw amount. ``keep`` names extra input columns
    (such as lineage) to pass through in front."""
    return bronze.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.yyyymmdd_to_date("sls_order_dt").alias("sls_order_dt"),
        C.yyyymmdd_to_date("sls_ship_dt").alias("sls_ship_dt"),
        C.yyyymmdd_to_date("sls_due_dt").alias("sls_due_dt"),
        C.repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def erp_cust_az12(bronze: DataFrame, as_of: Column | str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Strip the case-sensitive 'NAS' id prefix, NULL birth dates after ``as_of``
    (default: today), map gender spellings to Female / Male / n/a."""
    limit = as_of_date(as_of)
    return bronze.select(
        *keep,
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_if_after("bdate", limit).alias("bdate"),
        C.code_map("gen", C.ERP_GENDER).alias("gen"),
    )


def erp_loc_a101(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Remove dashes from customer ids; decode DE / US / USA, blank to 'n/a', pass
    any other country text through exactly."""
    return bronze.select(
        *keep,
        C.remove_char("cid", "-").alias("cid"),
        C.decode_country("cntry").alias("cntry"),
    )


def erp_px_cat_g1v2(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Categories are loaded unchanged."""
    return bronze.select(*keep, "id", "cat", "subcat", "maintenance")


def as_of_date(as_of: Column | str | None) -> Column:
    """The check date: a column, an ISO date string, or today when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


JOBS = {
    "crm_cust_info": crm_cust_info,
    "crm_prd_info": crm_prd_info,
    "crm_sales_details": crm_sales_details,
    "erp_cust_az12": erp_cust_az12,
    "erp_loc_a101": erp_loc_a101,
    "erp_px_cat_g1v2": erp_px_cat_g1v2,
}


def build_silver(bronze: dict[str, DataFrame], as_of: Column | str | None = None) -> dict[str, DataFrame]:
    """All six silver DataFrames from the six bronze DataFrames."""
    out = {}
    for name, job in JOBS.items():
        out[name] = job(bronze[name], as_of) if name == "erp_cust_az12" else job(bronze[name])
    return out
