"""Named warehouse queries. Each takes a Spark session and the folder holding the
raw tables (``<folder>/<table>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the work itself lives
in :mod:`strata.plans` and :mod:`strata.operators`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import (
    audits, bitemporal, deliveries, drift, drilldown, gate, incremental, lineage, load, planning, quality, reports, silver,
)
from strata.plans.warehouse import WarehouseRun
from strata.sources import landing, multiline
from strata.sources.tables import read_all_bronze, read_bronze, read_extract_lines
from strata.streaming import customers, sales


def _run(spark: SparkSession, folder: str) -> WarehouseRun:
    return WarehouseRun.from_folder(spark, folder)


# --- landing -> bronze ------------------------------------------------------

def _ingest(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Add the landed lines of one kind of file to bronze, and return them as loaded."""
    lines = read_extract_lines(spark, folder)
    load.append_landed_lines(spark, lines, table)
    return landing.ingest(lines, table)


def ingest_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "crm_sales_details")


def ingest_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "crm_cust_info")


def ingest_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "crm_prd_info")


def ingest_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "erp_cust_az12")


def ingest_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "erp_loc_a101")


def ingest_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "erp_px_cat_g1v2")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_extract_lines(spark, folder)
    load.append_rejects(spark, lines)
    return landing.ingest_rejects(lines)


def ingest_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.delivery_summary(read_extract_lines(spark, folder))


def ingest_multiline_records(spark: SparkSession, folder: str) -> DataFrame:
    return multiline.csv_records(read_extract_lines(spark, folder))


def ingest_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.reject_reasons(read_extract_lines(spark, folder))


def delivery_drift_profile(spark: SparkSession, folder: str) -> DataFrame:
    return drift.delivery_drift(spark, read_extract_lines(spark, folder))


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.late_order_lines(read_extract_lines(spark, folder))


# --- landing -> silver as a stream ----------------------------------------------

def _landed(folder: str) -> str:
    """The landing log for a stream. A pattern finds one file as well as a folder of files."""
    return f"{folder}/extract_lines*.parquet"


def _log_name(spark: SparkSession, folder: str) -> str:
    """A name for the landing log. Each has one of its own; one that was written anew gets a new one."""
    landed = spark.read.parquet(_landed(folder)).select(F.col("_metadata.file_modification_time").alias("at"))
    return hashlib.sha256(f"{folder} {landed.agg(F.min('at')).first()[0]}".encode()).hexdigest()[:16]


def _stream_home(spark: SparkSession, name: str, folder: str) -> str:
    """Where a stream keeps its tables and its progress for a landing log, so that its next run continues."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/streams/{name}/{_log_name(spark, folder)}"


def _stream_sales(spark: SparkSession, folder: str) -> str:
    home = _stream_home(spark, "sales", folder)
    sales.start_sales_stream(
        spark, _landed(folder), f"{home}/silver", f"{home}/quarantine", f"{home}/progress", available_now=True
    ).awaitTermination()
    return home


def ingest_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    return sales.read_silver_sales(spark, f"{_stream_sales(spark, folder)}/silver")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return sales.read_quarantine(spark, f"{_stream_sales(spark, folder)}/quarantine")


def stream_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    home = _stream_home(spark, "sales_by_month", folder)
    write = sales.totals_writer(f"{home}/lines", f"{home}/totals")
    sales.start_stream(spark, _landed(folder), write, f"{home}/progress", available_now=True).awaitTermination()
    return sales.read_totals(spark, f"{home}/totals")


def stream_customers_latest(spark: SparkSession, folder: str) -> DataFrame:
    home = _stream_home(spark, "customers", folder)
    customers.start_latest_customers(
        spark, _landed(folder), f"{home}/customers", f"{home}/progress", available_now=True
    ).awaitTermination()
    return customers.read_latest_customers(spark, f"{home}/customers")


def stream_sales_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    home = _stream_home(spark, "matched_sales", folder)
    tables = f"{home}/lines", f"{home}/customers"
    customers.start_matched_sales(spark, _landed(folder), *tables, f"{home}/progress", available_now=True).awaitTermination()
    return customers.read_matched_sales(spark, *tables)


# --- silver -------------------------------------------------------------------

def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return silver.customer_versions(read_bronze(spark, folder, "crm_cust_info"))


def product_history_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """The raw product table as the first load, then the deliveries."""
    lines = read_extract_lines(spark, folder)
    arrivals = lines.select("delivery_id", "delivered_at").distinct()
    deliveries = landing.ingest(lines, "crm_prd_info").join(arrivals, "delivery_id")
    return bitemporal.product_history_as_known(read_bronze(spark, folder, "crm_prd_info"), deliveries)


def silver_load_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The tables of each landing log are kept apart, so that the next call loads only what is new in it."""
    return incremental.load_deliveries(spark, read_extract_lines(spark, folder), f"silver_{_log_name(spark, folder)}")


def silver_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).silver["crm_cust_info"]


def silver_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).silver["crm_prd_info"]


def silver_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).silver["crm_sales_details"]


def silver_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).silver["erp_cust_az12"]


def silver_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).silver["erp_loc_a101"]


def silver_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).silver["erp_px_cat_g1v2"]


# --- gold ---------------------------------------------------------------------

def gold_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).dim_customers


def gold_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).dim_products


def gold_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).gold.fact_sales


def fact_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.fact_source_lines(read_extract_lines(spark, folder))


# --- quality ------------------------------------------------------------------

def dq_cust_id_null_or_dup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cust_id_null_or_dup(_run(spark, folder).silver["crm_cust_info"])


def dq_cust_key_untrimmed(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cust_key_untrimmed(_run(spark, folder).silver["crm_cust_info"])


def dq_marital_status_domain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.marital_status_domain(_run(spark, folder).silver["crm_cust_info"])


def dq_prd_id_null_or_dup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.prd_id_null_or_dup(_run(spark, folder).silver["crm_prd_info"])


def dq_prd_nm_untrimmed(spark: SparkSession, folder: str) -> DataFrame:
    return quality.prd_nm_untrimmed(_run(spark, folder).silver["crm_prd_info"])


def dq_prd_cost_null_or_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.prd_cost_null_or_negative(_run(spark, folder).silver["crm_prd_info"])


def dq_prd_line_domain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.prd_line_domain(_run(spark, folder).silver["crm_prd_info"])


def dq_prd_end_before_start(spark: SparkSession, folder: str) -> DataFrame:
    return quality.prd_end_before_start(_run(spark, folder).silver["crm_prd_info"])


def dq_bronze_due_date_invalid(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bronze_due_date_invalid(_run(spark, folder).bronze["crm_sales_details"])


def dq_sales_order_after_ship_or_due(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_order_after_ship_or_due(_run(spark, folder).silver["crm_sales_details"])


def dq_sales_measure_inconsistent(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_measure_inconsistent(_run(spark, folder).silver["crm_sales_details"])


def dq_birthdate_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return quality.birthdate_out_of_range(run.silver["erp_cust_az12"], run.as_of)


def dq_erp_gender_domain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.erp_gender_domain(_run(spark, folder).silver["erp_cust_az12"])


def dq_country_domain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.country_domain(_run(spark, folder).silver["erp_loc_a101"])


def dq_px_cat_untrimmed(spark: SparkSession, folder: str) -> DataFrame:
    return quality.px_cat_untrimmed(_run(spark, folder).silver["erp_px_cat_g1v2"])


def dq_maintenance_domain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.maintenance_domain(_run(spark, folder).silver["erp_px_cat_g1v2"])


def dq_customer_key_dup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_key_dup(_run(spark, folder).dim_customers)


def dq_product_key_dup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_key_dup(_run(spark, folder).dim_products)


def dq_customer_id_dup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_id_dup(_run(spark, folder).dim_customers)


def dq_product_number_dup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_number_dup(_run(spark, folder).dim_products)


def dq_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_orphans(_run(spark, folder).gold)


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return load.record_quality(spark, quality.summary(run.bronze, run.silver, run.gold, run.as_of))


def dq_negative_controls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_controls(_run(spark, folder).bronze)


# --- reports ------------------------------------------------------------------

def sales_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category_month(_run(spark, folder).sales)


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_sales_summary(_run(spark, folder).sales)


def top_products_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return reports.top_products_by_sales(run.sales, run.dim_products)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_totals(_run(spark, folder).silver["crm_sales_details"])


def sales_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_country_year(_run(spark, folder).sales)


def sales_margin_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    s = _run(spark, folder).silver
    return reports.sales_margin_by_category_month(s["crm_sales_details"], s["crm_prd_info"], s["erp_px_cat_g1v2"])


def distinct_customers_by_month_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_customers_by_month_approx(_run(spark, folder).silver["crm_sales_details"])


def customer_age_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_age_band_sales(_run(spark, folder).sales)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohort_retention(_run(spark, folder).silver["crm_sales_details"])


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_price_history(read_bronze(spark, folder, "crm_sales_details"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_bought_together(_run(spark, folder).silver["crm_sales_details"])


def sales_reconciliation_by_month(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return reports.sales_reconciliation_by_month(run.bronze["crm_sales_details"], run.gold.fact_sales)


def sales_at_every_level(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return drilldown.sales_at_every_level(run.gold.fact_sales, run.dim_products)


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    return planning.customer_value_scores(_run(spark, folder).silver["crm_sales_details"])


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return planning.product_demand_forecast(_run(spark, folder).silver["crm_sales_details"])


def customer_buying_spells(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.customer_buying_spells(_run(spark, folder).silver["crm_sales_details"])


# --- audits -------------------------------------------------------------------

def sales_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.sales_repair_audit(_run(spark, folder).bronze["crm_sales_details"])


def sales_date_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return audits.sales_date_rejections(_run(spark, folder).bronze["crm_sales_details"])


def customer_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.customer_dedup_report(_run(spark, folder).bronze["crm_cust_info"])


def products_without_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _run(spark, folder).silver
    return audits.products_without_category(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def categories_without_products(spark: SparkSession, folder: str) -> DataFrame:
    s = _run(spark, folder).silver
    return audits.categories_without_products(s["erp_px_cat_g1v2"], s["crm_prd_info"])


def erp_customers_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    s = _run(spark, folder).silver
    return audits.erp_customers_unmatched(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def erp_customer_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    s = _run(spark, folder).silver
    return audits.erp_customer_suggestions(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def customer_gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    s = _run(spark, folder).silver
    return audits.customer_gender_conflicts(s["crm_cust_info"], s["erp_cust_az12"])


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    s = _run(spark, folder).silver
    return audits.customer_country_conflicts(s["crm_cust_info"], s["erp_loc_a101"])


def fact_fanout_lines(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return audits.fact_fanout_lines(run.silver["crm_sales_details"], run.dim_products, run.dim_customers)


def product_version_history(spark: SparkSession, folder: str) -> DataFrame:
    s = _run(spark, folder).silver
    return audits.product_version_history(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.bronze_profile(_run(spark, folder).bronze)


def unmapped_source_codes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmapped_source_codes(_run(spark, folder).bronze)


def varchar_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.varchar_length_violations(_run(spark, folder).bronze)


# --- table writes ---------------------------------------------------------------
# These jobs write tables under the session's warehouse folder and return a
# small report of what they wrote.

def bronze_load_all(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_bronze_from_lines(spark, read_extract_lines(spark, folder))


def bronze_truncate(spark: SparkSession, folder: str) -> DataFrame:
    load.load_bronze_from_tables(spark, read_all_bronze(spark, folder))
    return load.truncate_bronze(spark)


def bronze_history_archive(spark: SparkSession, folder: str) -> DataFrame:
    return load.archive_bronze(spark, read_all_bronze(spark, folder))


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_silver(spark, read_all_bronze(spark, folder))


def silver_load_gated(spark: SparkSession, folder: str) -> DataFrame:
    return gate.load_silver_if_sound(spark, read_all_bronze(spark, folder))


def silver_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    return load.resume_silver_load(spark, read_all_bronze(spark, folder), written=3)


def gold_publish(spark: SparkSession, folder: str) -> DataFrame:
    load.load_silver(spark, read_all_bronze(spark, folder))
    return load.publish_gold(spark, load.silver_tables(spark))


def gold_fact_sales_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    return load.write_fact_by_year(spark, _run(spark, folder).gold.fact_sales)


def gold_fact_sales_clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return load.write_fact_clustered(spark, run.gold, run.silver["crm_sales_details"])


def customer_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    load.replace_customers(spark, read_bronze(spark, folder, "crm_cust_info"))
    return load.upsert_customers(spark, landing.ingest(read_extract_lines(spark, folder), "crm_cust_info"))


def customer_keys_persistent(spark: SparkSession, folder: str) -> DataFrame:
    """The first load of customers, then the deliveries."""
    first = read_bronze(spark, folder, "crm_cust_info").selectExpr(
        "cst_id", "CAST(NULL AS timestamp_ntz) AS delivered_at", "CAST(NULL AS bigint) AS delivery_id"
    )
    load.add_customer_keys(spark, first, first_load=True)
    lines = read_extract_lines(spark, folder)
    arrivals = lines.select("delivery_id", "delivered_at").distinct()
    return load.add_customer_keys(spark, landing.ingest(lines, "crm_cust_info").join(arrivals, "delivery_id"))


def warehouse_enforced_load(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_enforced(spark, read_all_bronze(spark, folder))


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return load.refresh(spark, read_extract_lines(spark, folder))
