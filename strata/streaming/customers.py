"""Customers kept up to date while their files land, and matched with the sales lines that name them.

Outputs are written per micro-batch into a ``batch_id`` partition, so a batch that is
replayed after a failure overwrites its own rows. Files may land in any order and more
than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.silver import CUSTOMER_TIE_BREAK, cleansed_customers, crm_sales_details
from strata.schemas import BRONZE, ddl
from strata.sources import landing
from strata.streaming.sales import BATCH_COLUMN, SILVER_SCHEMA, TABLE, start_stream, write_partition

CUSTOMERS = "crm_cust_info"
CUSTOMERS_SCHEMA = f"{ddl(BRONZE[CUSTOMERS], varchar=False)}, {BATCH_COLUMN} bigint"
LINES_SCHEMA = f"delivered_at timestamp_ntz, {SILVER_SCHEMA}"
FIRST_SCHEMA = f"cst_id bigint, first struct<delivered_at:timestamp_ntz,delivery_id:bigint,line_number:int,cst_key:string>, {BATCH_COLUMN} bigint"
#: A number above all day counts, so that a later day gives a smaller one of as many digits.
LAST_DAY = 20_000_000


def _preference() -> Column:
    """The record as texts that compare as the latest-record rule does: what counts comes first."""
    day = F.coalesce((F.lit(LAST_DAY) - F.unix_date("cst_create_date")).cast("string"), F.lit(""))
    return F.array(day, *[F.coalesce(F.concat(F.lit("0"), c), F.lit("1")) for c in CUSTOMER_TIE_BREAK])


def _record(preferred: Column) -> list[Column]:
    """The columns of the record behind ``_preference``."""
    texts = [preferred[i + 1] for i in range(len(CUSTOMER_TIE_BREAK))]
    day = F.when(preferred[0] != "", F.date_from_unix_date(F.lit(LAST_DAY) - preferred[0].cast("int")))
    return [F.when(t != "1", F.substring(t, 2, 2**31 - 1)).alias(c) for t, c in zip(texts, CUSTOMER_TIE_BREAK)] + [day.alias("cst_create_date")]


def start_latest_customers(
    spark: SparkSession, landing_path: str, customers_path: str, checkpoint_path: str, **options
) -> StreamingQuery:
    """Keep the latest record of each customer while files land; for ``options`` see :func:`start_stream`.

    The latest record so far is the state of its customer in the stream's state store, so
    a batch reads no earlier records. Those that it changes are written.
    """

    def latest(lines: DataFrame) -> DataFrame:
        records = landing.loaded(landing.parse_kind(lines, CUSTOMERS), CUSTOMERS).filter("cst_id IS NOT NULL")
        return records.groupBy("cst_id").agg(F.min(_preference()).alias("preferred"))

    def write(changed: DataFrame, batch_id: int) -> None:
        write_partition(changed.select("cst_id", *_record(F.col("preferred"))), customers_path, batch_id)

    return start_stream(spark, landing_path, write, checkpoint_path, prepare=latest, output_mode="update", **options)


def read_latest_customers(spark: SparkSession, customers_path: str) -> DataFrame:
    """The customers as of the last batch, cleansed like the silver table."""
    newest = Window.partitionBy("cst_id").orderBy(F.desc(BATCH_COLUMN))
    states = spark.read.schema(CUSTOMERS_SCHEMA).parquet(customers_path)
    return cleansed_customers(states.withColumn("age", F.row_number().over(newest)).filter("age = 1"))


def start_matched_sales(
    spark: SparkSession, landing_path: str, lines_path: str, customers_path: str, checkpoint_path: str, **options
) -> StreamingQuery:
    """Keep cleansed sales lines and the first delivered record of each customer; for ``options`` see :func:`start_stream`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sales = landing.parse_kind(batch, TABLE).filter("reason IS NULL")
        write_partition(crm_sales_details(sales, keep=("delivered_at", *landing.LINEAGE)), lines_path, batch_id)
        customers = landing.parse_kind(batch, CUSTOMERS).filter("reason IS NULL AND cst_id IS NOT NULL")
        first = F.min(F.struct("delivered_at", "delivery_id", "line_number", "cst_key")).alias("first")
        write_partition(customers.groupBy("cst_id").agg(first), customers_path, batch_id)

    return start_stream(spark, landing_path, write, checkpoint_path, **options)


def read_matched_sales(spark: SparkSession, lines_path: str, customers_path: str) -> DataFrame:
    """Every sales line once, with the number of its customer as delivered first and the time when both had landed.

    The two are matched here rather than when they land, since a customer's file may come
    any time after the line, and an earlier record of the customer after a later one. Lines
    still waiting for their customer have NULL in both columns.
    """
    lines = spark.read.schema(LINES_SCHEMA).parquet(lines_path).drop(BATCH_COLUMN)
    first = spark.read.schema(FIRST_SCHEMA).parquet(customers_path).groupBy("cst_id").agg(F.min("first").alias("first"))
    matched = lines.join(first, lines["sls_cust_id"] == first["cst_id"], "left")
    matched_at = F.when(F.col("first").isNotNull(), F.greatest("delivered_at", "first.delivered_at"))
    return matched.select(
        *[c for c in lines.columns if c != "delivered_at"], F.col("first.cst_key").alias("customer_number"), matched_at.alias("matched_at")
    )
