"""The warehouse's data-quality suite.

Each check returns its offending rows; an empty result is a pass. Listings of
code domains return the distinct values and assert nothing. ``summary`` runs
every check that states an expectation and reports one row per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import untrimmed
from strata.operators import quality as Q
from strata.plans.gold import StarSchema
from strata.plans.silver import as_of_date

OLDEST_BIRTHDATE = "1924-01-01"
DUE_DATE_MIN = 19000101
DUE_DATE_MAX = 20500101


# --- silver customers ---------------------------------------------------------

def cust_id_null_or_dup(cust: DataFrame) -> DataFrame:
    """Customer ids that are NULL or held by more than one cleansed row."""
    return Q.null_or_duplicate(cust, "cst_id")


def cust_key_untrimmed(cust: DataFrame) -> DataFrame:
    """Customer numbers with edge spaces (the cleansing keeps them as delivered)."""
    return Q.violations(cust, untrimmed("cst_key")).select("cst_key")


def marital_status_domain(cust: DataFrame) -> DataFrame:
    return Q.domain(cust, "cst_marital_status")


# --- silver products ----------------------------------------------------------

def prd_id_null_or_dup(prd: DataFrame) -> DataFrame:
    """Product version ids that are NULL or reused."""
    return Q.null_or_duplicate(prd, "prd_id")


def prd_nm_untrimmed(prd: DataFrame) -> DataFrame:
    return Q.violations(prd, untrimmed("prd_nm")).select("prd_nm")


def no_cost(cost: Column) -> Column:
    return cost.isNull() | (cost < 0)


def prd_cost_null_or_negative(prd: DataFrame) -> DataFrame:
    return Q.violations(prd, no_cost(F.col("prd_cost"))).select("prd_cost")


def prd_line_domain(prd: DataFrame) -> DataFrame:
    return Q.domain(prd, "prd_line")


def prd_end_before_start(prd: DataFrame) -> DataFrame:
    """Versions ending before they start (two versions starting the same day)."""
    return Q.violations(prd, F.col("prd_end_dt") < F.col("prd_start_dt"))


# --- sales --------------------------------------------------------------------

def invalid_due_date(c: Column) -> Column:
    """Raw yyyymmdd due date that is non-positive, not 8 characters, or outside
    1900-01-01 .. 2050-01-01."""
    return (
        (c <= 0)
        | (F.length(c.cast("string")) != 8)
        | (c > DUE_DATE_MAX)
        | (c < DUE_DATE_MIN)
    )


def bronze_due_date_invalid(bronze_sales: DataFrame) -> DataFrame:
    """Raw order lines with an invalid due date; 0 is shown as NULL."""
    d = F.col("sls_due_dt")
    return Q.violations(bronze_sales, invalid_due_date(d)).select(F.nullif(d, F.lit(0)).alias("sls_due_dt"))


def order_too_late() -> Column:
    """An order date after the shipping or the due date."""
    ordered = F.col("sls_order_dt")
    return (ordered > F.col("sls_ship_dt")) | (ordered > F.col("sls_due_dt"))


def sales_order_after_ship_or_due(sales: DataFrame) -> DataFrame:
    return Q.violations(sales, order_too_late())


def measure_inconsistent(sales: Column, qty: Column, price: Column) -> Column:
    """Missing or non-positive measures, or sales different from quantity x price."""
    return (
        (sales != qty * price)
        | sales.isNull() | qty.isNull() | price.isNull()
        | (sales <= 0) | (qty <= 0) | (price <= 0)
    )


def sales_measure_inconsistent(sales: DataFrame) -> DataFrame:
    """Distinct inconsistent (sales, quantity, price) triples, ascending, NULLs last."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = Q.violations(sales, measure_inconsistent(s, q, p)).select(s, q, p).distinct()
    return bad.orderBy(s.asc_nulls_last(), q.asc_nulls_last(), p.asc_nulls_last())


# --- ERP ----------------------------------------------------------------------

def outside_lifetime(born: Column, as_of: Column | str | None) -> Column:
    return (born < F.lit(OLDEST_BIRTHDATE).cast("date")) | (born > as_of_date(as_of))


def birthdate_out_of_range(demo: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after the check date."""
    return Q.violations(demo, outside_lifetime(F.col("bdate"), as_of)).select("bdate").distinct()


def erp_gender_domain(demo: DataFrame) -> DataFrame:
    return Q.domain(demo, "gen")


def country_domain(loc: DataFrame) -> DataFrame:
    return Q.domain(loc, "cntry").orderBy(F.col("cntry").asc_nulls_last())


def px_cat_untrimmed(cat: DataFrame) -> DataFrame:
    return Q.untrimmed_rows(cat, ["cat", "subcat", "maintenance"])


def maintenance_domain(cat: DataFrame) -> DataFrame:
    return Q.domain(cat, "maintenance")


# --- gold ---------------------------------------------------------------------

def customer_key_dup(dim_customers: DataFrame) -> DataFrame:
    return Q.duplicates(dim_customers, "customer_key")


def product_key_dup(dim_products: DataFrame) -> DataFrame:
    return Q.duplicates(dim_products, "product_key")


def customer_id_dup(dim_customers: DataFrame) -> DataFrame:
    """Natural customer ids on several dimension rows (an ERP id repeats)."""
    return Q.duplicates(dim_customers, "customer_id")


def product_number_dup(dim_products: DataFrame) -> DataFrame:
    """Product numbers on several dimension rows (two categories, or a repeated
    category row)."""
    return Q.duplicates(dim_products, "product_number")


def fact_orphans(gold: StarSchema) -> DataFrame:
    """Fact rows whose customer or product key finds no dimension row."""
    return Q.orphans(
        gold.fact_sales,
        [("customer_key", gold.dim_customers, "customer_key"), ("product_key", gold.dim_products, "product_key")],
    )


# --- suite --------------------------------------------------------------------

def _row_counts(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """check_id and bad_rows of several checks on the rows of one table, from one scan."""
    counted = df.agg(*[bad.cast("bigint").alias(name) for name, bad in checks.items()])
    return counted.unpivot([], list(checks), "check_id", "bad_rows")


def summary(
    bronze: dict[str, DataFrame],
    silver: dict[str, DataFrame],
    gold: StarSchema,
    as_of: Column | str | None = None,
) -> DataFrame:
    """One row per check that expects no rows: check_id, bad_rows, passed."""
    customers, products, sales = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    born = F.col("bdate")
    parts = [
        _row_counts(customers, {"dq_cust_key_untrimmed": F.count_if(untrimmed("cst_key"))}),
        _row_counts(
            products,
            {
                "dq_prd_nm_untrimmed": F.count_if(untrimmed("prd_nm")),
                "dq_prd_cost_null_or_negative": F.count_if(no_cost(F.col("prd_cost"))),
                "dq_prd_end_before_start": F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt")),
            },
        ),
        _row_counts(
            bronze["crm_sales_details"],
            {"dq_bronze_due_date_invalid": F.count_if(invalid_due_date(F.col("sls_due_dt")))},
        ),
        _row_counts(
            sales,
            {
                "dq_sales_order_after_ship_or_due": F.count_if(order_too_late()),
                "dq_sales_measure_inconsistent": F.count_distinct(F.when(measure_inconsistent(s, q, p), F.struct(s, q, p))),
            },
        ),
        _row_counts(
            silver["erp_cust_az12"],
            {"dq_birthdate_out_of_range": F.count_distinct(F.when(outside_lifetime(born, as_of), born))},
        ),
        _row_counts(
            silver["erp_px_cat_g1v2"],
            {"dq_px_cat_untrimmed": F.count_if(Q.any_untrimmed(["cat", "subcat", "maintenance"]))},
        ),
    ]
    groups = {
        "dq_cust_id_null_or_dup": cust_id_null_or_dup(customers),
        "dq_prd_id_null_or_dup": prd_id_null_or_dup(products),
        "dq_customer_key_dup": customer_key_dup(gold.dim_customers),
        "dq_product_key_dup": product_key_dup(gold.dim_products),
        "dq_customer_id_dup": customer_id_dup(gold.dim_customers),
        "dq_product_number_dup": product_number_dup(gold.dim_products),
        "dq_fact_orphans": fact_orphans(gold),
    }
    parts += [rows.agg(F.lit(name).alias("check_id"), F.count(F.lit(1)).alias("bad_rows")) for name, rows in groups.items()]
    return reduce(DataFrame.unionAll, parts).select("check_id", "bad_rows", (F.col("bad_rows") == 0).alias("passed"))


def negative_controls(bronze: dict[str, DataFrame]) -> DataFrame:
    """Three checks run on the raw layer, where they must find rows."""
    cust, prd = bronze["crm_cust_info"], bronze["crm_prd_info"]
    parts = [
        ("cust_id_null_or_dup", Q.null_or_duplicate(cust, "cst_id")),
        ("cust_firstname_untrimmed", Q.violations(cust, untrimmed("cst_firstname"))),
        ("prd_cost_null_or_negative", Q.violations(prd, no_cost(F.col("prd_cost")))),
    ]
    out = reduce(
        DataFrame.unionAll,
        [df.agg(F.count(F.lit(1)).alias("bad_rows")).select(F.lit(n).alias("control_id"), "bad_rows") for n, df in parts],
    )
    return out.select("control_id", F.col("bad_rows").cast("bigint"), (F.col("bad_rows") > 0).alias("fires"))
