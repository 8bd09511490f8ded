"""A silver load that is published only if the cleansed rows keep the warehouse's expectations."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleanse import untrimmed
from strata.operators.quality import any_untrimmed
from strata.plans import quality
from strata.plans.layers import Layer
from strata.plans.load import silver_layer, write_silver
from strata.schemas import SILVER_TABLES

log = logging.getLogger(__name__)

RESULTS = (
    "check_id string, table_name string, row_count bigint, bad_rows bigint, passed boolean, published boolean, "
    "checked_at timestamp, run_id string"
)
#: Ids that may be neither NULL nor repeated.
UNIQUE = {"dq_cust_id_null_or_dup": ("crm_cust_info", "cst_id"), "dq_prd_id_null_or_dup": ("crm_prd_info", "prd_id")}


def row_expectations(as_of: Column | str | None = None) -> dict[str, dict[str, Column]]:
    """For each silver table the checks that a single row can break, as conditions of a bad row."""
    measures = (F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))
    return {
        "crm_cust_info": {"dq_cust_key_untrimmed": untrimmed("cst_key")},
        "crm_prd_info": {
            "dq_prd_nm_untrimmed": untrimmed("prd_nm"),
            "dq_prd_cost_null_or_negative": quality.no_cost(F.col("prd_cost")),
            "dq_prd_end_before_start": F.col("prd_end_dt") < F.col("prd_start_dt"),
        },
        "crm_sales_details": {
            "dq_sales_order_after_ship_or_due": quality.order_too_late(),
            "dq_sales_measure_inconsistent": quality.measure_inconsistent(*measures),
        },
        "erp_cust_az12": {"dq_birthdate_out_of_range": quality.outside_lifetime(F.col("bdate"), as_of)},
        "erp_px_cat_g1v2": {"dq_px_cat_untrimmed": any_untrimmed(["cat", "subcat", "maintenance"])},
    }


def rows_without_own_id(rows: DataFrame, key: str) -> int:
    """Rows whose ``key`` is NULL or shared with another row."""
    groups = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") > 1) | F.col(key).isNull())
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def load_silver_if_sound(
    spark: SparkSession, bronze: dict[str, DataFrame], max_bad_share: float = 0.0, as_of: Column | str | None = None
) -> DataFrame:
    """Write all six silver tables, and publish them together if every expectation holds.

    An expectation holds if at most ``max_bad_share`` of the table's rows break it. Rows are
    counted and checked while they are written; only ids are read again, to find repeated ones.
    If one fails, readers keep the previous load, and a warning names the failed checks.

    Returns a row for each check, which ``quality.silver_gate`` keeps for refused loads too:
    ``check_id``, ``table_name``, ``row_count``, ``bad_rows``, ``passed`` and ``published``.
    """
    silver, now = silver_layer(spark), datetime.now().replace(microsecond=0)
    run = silver.new_run()
    expected = row_expectations(as_of)
    measures = {table: {name: F.count_if(bad) for name, bad in checks.items()} for table, checks in expected.items()}
    seen: dict[str, Observation] = {}
    audit = write_silver(silver, run, bronze, SILVER_TABLES, now, as_of, watched=seen, measures=measures)
    counts = {name: seen[name].get for name in SILVER_TABLES}
    found = [(check, table, counts[table][check]) for table, checks in expected.items() for check in checks]
    for check, (table, key) in UNIQUE.items():
        found.append((check, table, rows_without_own_id(silver.written(run, table), key)))
    passed = {check: bad <= max_bad_share * counts[table]["rows"] for check, table, bad in found}
    sound = all(passed.values())

    results = Layer(spark, "quality", {"silver_gate": T.StructType.fromDDL(RESULTS)}).create()
    rows = [(c, f"silver.{t}", counts[t]["rows"], bad, passed[c], sound, now, run) for c, t, bad in found]
    if sound:
        silver.write(run, "load_audit", spark.createDataFrame(audit, silver.tables["load_audit"]))
        silver.publish(run, replaced=[*SILVER_TABLES, "customer_records"], extended=["load_audit"])
    else:
        log.warning("silver load refused: %s", ", ".join(sorted(c for c, ok in passed.items() if not ok)))
    report_run = results.new_run()
    written = results.write(report_run, "silver_gate", spark.createDataFrame(rows, results.tables["silver_gate"]))
    results.publish(report_run, extended=["silver_gate"])
    return written.drop("checked_at", "run_id")
