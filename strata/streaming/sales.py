"""Continuous ingestion of landed sales files into silver order lines.

New batches of the landing log (one row per physical line of a delivered file,
the same shape as the batch landing log) appear as Parquet files in a landing
folder. A Structured Streaming query picks them up in arrival order, parses the
sales lines exactly as the batch ingest does, cleanses them exactly as the
silver load does, and appends:

* loaded lines to the silver sales folder, keyed by ``delivery_id`` and
  ``line_number``;
* rejected lines to the quarantine folder, with the reason;
* monthly totals of the lines not delivered before to the totals folder.

Exactly once: all outputs are written per micro-batch into a ``batch_id``
partition with dynamic partition overwrite. Structured Streaming logs a batch's
input offsets before running it and replays the same input after a failure,
so a replayed batch overwrites its own partition with the same rows instead of
appending them twice. Progress lives in the checkpoint folder, so a restarted
query continues after the last committed batch.

There is no watermark: a late or out-of-order delivery is processed
whenever it lands, like any other, and a redelivered file is processed again as
its own delivery. The result depends neither on how arrivals are grouped into
batches nor on stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.silver import crm_sales_details
from strata.schemas import BRONZE, ddl
from strata.sources import landing

LANDING_SCHEMA = (
    "line_id bigint, delivery_id bigint, file_name string, delivered_at timestamp_ntz, "
    "line_number int, line string"
)
SILVER_SCHEMA = (
    "delivery_id bigint, line_number int, sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
    "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
    "batch_id bigint"
)
QUARANTINE_SCHEMA = (
    "line_id bigint, delivery_id bigint, file_name string, delivered_at timestamp_ntz, line_number int, "
    "line string, reason string, batch_id bigint"
)
TOTALS_SCHEMA = "order_month date, lines bigint, quantity bigint, sales_amount bigint, batch_id bigint"
TABLE = "crm_sales_details"
BATCH_COLUMN = "batch_id"


def cleanse_landed_sales(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver order lines (with ``delivery_id`` and ``line_number`` in front) and
    quarantined lines from a batch of the landing log."""
    parsed = landing.parse_kind(lines, TABLE)
    silver = crm_sales_details(landing.loaded(parsed, TABLE), keep=tuple(landing.LINEAGE))
    rejects = parsed.filter("reason IS NOT NULL")
    return silver, rejects.select("line_id", "delivery_id", "file_name", "delivered_at", "line_number", "line", "reason")


def write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows, replacing what an interrupted run of it wrote. No rows write no partition."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def batch_writer(silver_path: str, quarantine_path: str):
    """The ``foreachBatch`` function that writes loaded and rejected lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        silver, rejects = cleanse_landed_sales(batch)
        write_partition(silver, silver_path, batch_id)
        write_partition(rejects, quarantine_path, batch_id)

    return write


def totals_writer(lines_path: str, totals_path: str):
    """The ``foreachBatch`` function that keeps monthly totals, counting equal lines once.

    ``lines_path`` holds every distinct line so far in its raw form; a batch adds those
    that no earlier batch had, and their totals.
    """
    raw = BRONZE[TABLE]
    schema = f"{ddl(raw, varchar=False)}, {BATCH_COLUMN} bigint"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = landing.loaded(landing.parse_kind(batch, TABLE), TABLE).select(*raw.names).distinct()
        if batch_id:
            known = spark.read.schema(schema).parquet(lines_path).filter(F.col(BATCH_COLUMN) < batch_id)
            same = reduce(Column.__and__, [lines[c].eqNullSafe(known[c]) for c in raw.names])
            lines = lines.join(known, same, "left_anti")
        write_partition(lines, lines_path, batch_id)
        added = spark.read.schema(schema).parquet(lines_path).filter(F.col(BATCH_COLUMN) == batch_id)
        totals = crm_sales_details(added).groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("sls_quantity").cast("bigint")).alias("quantity"),
            F.sum(F.col("sls_sales").cast("bigint")).alias("sales_amount"),
        )
        write_partition(totals, totals_path, batch_id)

    return write


def start_stream(
    spark: SparkSession,
    landing_path: str,
    write: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
    prepare: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that gives the landed lines to ``write``. ``available_now`` processes
    what has landed and stops (a scheduled run); otherwise it runs every ``processing_time``.
    ``prepare`` transforms the stream before, with state if need be, and ``output_mode`` says
    which rows of it each batch gets."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = prepare(reader.parquet(landing_path))
    writer = lines.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_sales_stream(
    spark: SparkSession, landing_path: str, silver_path: str, quarantine_path: str, checkpoint_path: str, **options
) -> StreamingQuery:
    """Start the ingestion of sales lines; for ``options`` see :func:`start_stream`."""
    return start_stream(spark, landing_path, batch_writer(silver_path, quarantine_path), checkpoint_path, **options)


def read_silver_sales(spark: SparkSession, silver_path: str) -> DataFrame:
    """The streamed silver order lines, without the batch column."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).drop(BATCH_COLUMN)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined sales lines, without the batch column."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).drop(BATCH_COLUMN)


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Monthly totals over all batches."""
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
    return totals.groupBy("order_month").agg(*[F.sum(c).alias(c) for c in ("lines", "quantity", "sales_amount")])
