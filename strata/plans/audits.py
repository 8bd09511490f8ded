"""Audits that explain what the cleansing did and where sources disagree:
repaired measures, rejected dates, deduplicated customers, unmatched codes and
ids, conflicting attributes, fan-out, column profiles and length violations.

Where two large inputs meet, each side is aggregated to its join key first, so
the join handles one row per key instead of one per raw line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import cleanse as C
from strata.operators.matching import one_edit_apart
from strata.plans.silver import latest_customer_records
from strata.schemas import VARCHAR_LIMIT, text_columns

SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def sales_repair_audit(bronze_sales: DataFrame) -> DataFrame:
    """Raw order lines whose sales amount or price the cleansing changed."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    out = bronze_sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        s.alias("raw_sales"), q.alias("raw_quantity"), p.alias("raw_price"),
        C.repaired_sales(s, q, p).alias("sales"),
        C.repaired_price(s, q, p).alias("price"),
    )
    changed = ~F.col("sales").eqNullSafe(F.col("raw_sales")) | ~F.col("price").eqNullSafe(F.col("raw_price"))
    return out.filter(changed)


def sales_date_rejections(bronze_sales: DataFrame) -> DataFrame:
    """One row per raw non-NULL date value the cleansing turned into NULL, with
    the reason. One scan: the three dates are unpivoted with ``explode``."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in SALES_DATE_COLUMNS
    ])
    long = bronze_sales.select("sls_ord_num", "sls_prd_key", F.explode(cells).alias("cell")).select(
        "sls_ord_num", "sls_prd_key", "cell.column_name", "cell.raw_value"
    )
    v = F.col("raw_value")
    return long.filter(v.isNotNull() & C.yyyymmdd_to_date(v).isNull()).withColumn(
        "reason", C.date_rejection_reason(v)
    )


def customer_dedup_report(bronze_cust: DataFrame) -> DataFrame:
    """Per customer id: raw and distinct record counts, NULL-dated records, and the
    creation date the latest-record rule keeps (NULL when a NULL-dated row exists)."""
    d = F.col("cst_create_date")
    everything = F.struct(*[F.col(c) for c in bronze_cust.columns])
    g = bronze_cust.filter(F.col("cst_id").isNotNull()).groupBy("cst_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct(everything).alias("distinct_rows"),
        F.count_if(d.isNull()).alias("null_dates"),
        F.max(d).alias("_latest"),
    )
    return g.select(
        "cst_id", "raw_rows", "distinct_rows", F.col("null_dates").cast("bigint"),
        F.when(F.col("null_dates") > 0, F.lit(None).cast("date")).otherwise(F.col("_latest")).alias("kept_create_date"),
    )


def products_without_category(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Category codes of products that no category row defines (NULL included)."""
    per_code = prd.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("product_versions"),
        F.count_if(F.col("prd_end_dt").isNull()).cast("bigint").alias("current_products"),
    )
    ids = cat.select(F.col("id")).filter(F.col("id").isNotNull()).distinct()
    return per_code.join(ids, per_code["cat_id"] == ids["id"], "left_anti")


def categories_without_products(cat: DataFrame, prd: DataFrame) -> DataFrame:
    """Category rows that no product version refers to."""
    used = prd.select(F.col("cat_id")).filter(F.col("cat_id").isNotNull()).distinct()
    return cat.join(used, cat["id"] == used["cat_id"], "left_anti")


def erp_customers_unmatched(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """ERP ids (after cleansing) that equal no CRM customer number, per source."""
    keys = cust.select(F.col("cst_key")).filter(F.col("cst_key").isNotNull()).distinct()
    parts = []
    for source, df in (("erp_cust_az12", demo), ("erp_loc_a101", loc)):
        counts = df.groupBy("cid").agg(F.count(F.lit(1)).alias("row_count"))
        unmatched = counts.join(keys, counts["cid"] == keys["cst_key"], "left_anti")
        parts.append(unmatched.select(F.lit(source).alias("source"), "cid", "row_count"))
    return reduce(DataFrame.unionAll, parts)


def erp_customer_suggestions(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """For ERP ids without a CRM customer, the customers without an ERP row whose number is one edit away.

    ``candidates`` is the number of customers suggested for the id. Spaces and case count as characters.
    """
    numbers = cust.select("cst_key").dropna().distinct()
    parts = []
    for source, df in (("erp_cust_az12", demo), ("erp_loc_a101", loc)):
        ids = df.select("cid").dropna().distinct()
        without_customer = ids.join(numbers, ids["cid"] == numbers["cst_key"], "left_anti")
        without_row = numbers.join(ids, ids["cid"] == numbers["cst_key"], "left_anti")
        pairs = one_edit_apart(without_customer, without_row)
        parts.append(pairs.select(F.lit(source).alias("source"), "cid", "cst_key"))
    suggested = reduce(DataFrame.unionAll, parts)
    return suggested.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("source", "cid")))


def customer_gender_conflicts(cust: DataFrame, demo: DataFrame) -> DataFrame:
    """Customers whose known CRM and ERP genders disagree."""
    d = demo.select(F.col("cid"), F.col("gen").alias("erp_gender")).filter(
        F.col("erp_gender") != C.NA
    ).distinct()
    c = cust.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_gndr").alias("crm_gender"),
    ).filter(F.col("crm_gender") != C.NA)
    j = c.join(d, c["customer_number"] == d["cid"])
    return j.filter(F.col("crm_gender") != F.col("erp_gender")).select(
        "customer_id", "customer_number", "crm_gender", "erp_gender"
    ).distinct()


def customer_country_conflicts(cust: DataFrame, loc: DataFrame) -> DataFrame:
    """Customers whose location rows give more than one country."""
    per_id = loc.groupBy("cid", "cntry").agg(F.count(F.lit(1)).alias("_n")).groupBy("cid").agg(
        F.count(F.lit(1)).alias("countries"), F.sum("_n").alias("location_rows")
    ).filter(F.col("countries") > 1)
    c = cust.select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"))
    j = c.join(per_id, c["customer_number"] == per_id["cid"])
    return j.groupBy("customer_id", "customer_number").agg(
        F.sum("countries").cast("bigint").alias("countries"),
        F.sum("location_rows").cast("bigint").alias("location_rows"),
    )


def fact_fanout_lines(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order-line pairs (product number, customer id) that the fact multiplies."""
    pairs = sales.groupBy("sls_prd_key", "sls_cust_id").agg(F.count(F.lit(1)).alias("sales_lines"))
    pm = products.filter(F.col("product_number").isNotNull()).groupBy("product_number").agg(
        F.count(F.lit(1)).alias("product_matches")
    )
    cm = customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("customer_matches")
    )
    j = pairs.join(pm, pairs["sls_prd_key"] == pm["product_number"], "left").join(
        cm, pairs["sls_cust_id"] == cm["customer_id"], "left"
    )
    p = F.coalesce(F.col("product_matches"), F.lit(0))
    c = F.coalesce(F.col("customer_matches"), F.lit(0))
    return j.select(
        "sls_prd_key", "sls_cust_id", "sales_lines",
        p.alias("product_matches"), c.alias("customer_matches"),
        (F.col("sales_lines") * F.greatest(p, F.lit(1)) * F.greatest(c, F.lit(1))).alias("fact_rows"),
    ).filter((F.col("product_matches") > 1) | (F.col("customer_matches") > 1))


def product_version_history(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Every product version with its validity dates and category; the current
    versions are the product dimension's rows without its key."""
    p, k = prd.alias("p"), cat.alias("k")
    j = p.join(k, F.col("p.cat_id") == F.col("k.id"), "left")
    return j.select(
        F.col("p.prd_id").alias("product_id"),
        F.col("p.prd_key").alias("product_number"),
        F.col("p.prd_nm").alias("product_name"),
        F.col("p.cat_id").alias("category_id"),
        F.col("k.cat").alias("category"),
        F.col("k.subcat").alias("subcategory"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("product_line"),
        F.col("p.prd_start_dt").alias("valid_from"),
        F.col("p.prd_end_dt").alias("valid_to"),
        F.col("p.prd_end_dt").isNull().alias("is_current"),
    )


def column_profile(name: str, df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row, NULL and blank counts and a distinct-value estimate for every column of
    one table, from one scan.

    Each row is unpivoted into one cell per column (the value as text, which keeps
    distinct values distinct for every type used here) and the cells are grouped by
    column name. The aggregation is partial on the map side, so the shuffle carries
    one row per column and task, and every column shares a single sketch
    expression instead of one wide aggregate buffer per column.
    """
    cells = F.array(*[
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
            F.col(f.name).cast("string").alias("value"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    v = F.col("value")
    blank = F.col("is_text") & (F.trim(v) == "")
    stats = (
        df.select(F.inline(cells))
        .groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(v.isNull()).alias("null_count"),
            F.count_if(F.coalesce(blank, F.lit(False))).alias("blank_count"),
            F.approx_count_distinct(v, rsd).cast("double").alias("distinct_estimate"),
        )
    )
    # One row per column even when the table is empty: the schema's column list
    # (not the data) drives the output.
    names = df.sparkSession.createDataFrame(
        [(i, f.name) for i, f in enumerate(df.schema.fields)], "position int, column_name string"
    )
    zero = F.lit(0).cast("bigint")
    return (
        names.join(F.broadcast(stats), "position", "left")
        .select(
            F.lit(name).alias("table_name"), "column_name",
            F.coalesce(F.col("row_count").cast("bigint"), zero).alias("row_count"),
            F.coalesce(F.col("null_count").cast("bigint"), zero).alias("null_count"),
            F.coalesce(F.col("blank_count").cast("bigint"), zero).alias("blank_count"),
            F.coalesce(F.col("distinct_estimate"), F.lit(0.0)).alias("distinct_estimate"),
        )
    )


def bronze_profile(bronze: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, [column_profile(n, df) for n, df in bronze.items()])


def _decoded_unmapped(df: DataFrame, table: str, column: str, silver_value: F.Column, pass_through: bool) -> DataFrame:
    raw = F.col(column)
    g = df.groupBy(raw.alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
    sv = silver_value
    unmapped = sv == C.NA
    if pass_through:
        unmapped = unmapped | sv.eqNullSafe(F.col("raw_value"))
    return g.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value",
        sv.alias("silver_value"), "row_count",
    ).filter(unmapped)


def unmapped_source_codes(bronze: dict[str, DataFrame]) -> DataFrame:
    """Raw codes the decoding rules send to 'n/a' or pass through unchanged.
    Counts are aggregated per raw value before decoding, so each rule runs once
    per distinct value."""
    latest = latest_customer_records(bronze["crm_cust_info"])
    rv = F.col("raw_value")
    parts = [
        _decoded_unmapped(latest, "crm_cust_info", "cst_material_status", C.code_map(rv, C.MARITAL_STATUS), False),
        _decoded_unmapped(latest, "crm_cust_info", "cst_gndr", C.code_map(rv, C.CRM_GENDER), False),
        _decoded_unmapped(bronze["crm_prd_info"], "crm_prd_info", "prd_line", C.code_map(rv, C.PRODUCT_LINE), False),
        _decoded_unmapped(bronze["erp_cust_az12"], "erp_cust_az12", "gen", C.code_map(rv, C.ERP_GENDER), False),
        _decoded_unmapped(bronze["erp_loc_a101"], "erp_loc_a101", "cntry", C.decode_country(rv), True),
    ]
    return reduce(DataFrame.unionAll, parts)


def varchar_length_violations(bronze: dict[str, DataFrame], limit: int = VARCHAR_LIMIT) -> DataFrame:
    """Raw text values longer than the column limit, counted in code points.
    Each table is scanned once; its text columns are unpivoted with ``explode``."""
    parts = []
    for name, df in bronze.items():
        cols = text_columns(df.schema)
        if not cols:
            continue
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        long = df.select(F.explode(cells).alias("cell")).select("cell.column_name", "cell.value")
        parts.append(
            long.filter(F.length("value") > limit).select(
                F.lit(name).alias("table_name"), "column_name", "value", F.length("value").cast("int").alias("length")
            )
        )
    return reduce(DataFrame.unionAll, parts)
