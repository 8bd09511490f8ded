"""Jobs that write warehouse tables.

Each layer is a :class:`strata.plans.layers.Layer`: a job writes all its tables under
a run of its own and then publishes them in one step. A job that stops or fails
leaves what readers see as it was, and is simply started again.
"""

from __future__ import annotations

import logging
import time
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.clustering import clustered, range_cuts
from strata.operators.keys import dense_key
from strata.plans import quality
from strata.plans.deliveries import file_counts
from strata.plans.gold import StarSchema, build_gold
from strata.plans.layers import Layer
from strata.plans.silver import build_silver, cleansed_customers, latest_customer_records
from strata.schemas import BRONZE, BRONZE_TABLES, GOLD, GOLD_TABLES, LOAD_TS_COLUMN, SILVER, SILVER_TABLES, VARCHAR_LIMIT, ddl, text_columns
from strata.sources import landing
from strata.sources.files import read_csv_files

log = logging.getLogger(__name__)

REJECTS = "load_rejects"
LINEAGE = T.StructType().add("delivery_id", T.LongType()).add("line_number", T.IntegerType())


def _schema(base: T.StructType, more: str) -> T.StructType:
    return T.StructType([*base.fields, *T.StructType.fromDDL(more).fields])


def bronze_layer(spark: SparkSession) -> Layer:
    """The six raw tables, and the landed lines that none of them could load. Where a row
    came from a landed line, hidden columns say from which."""
    tables = {name: T.StructType([*schema.fields, *LINEAGE.fields]) for name, schema in BRONZE.items()}
    tables[REJECTS] = T.StructType.fromDDL(
        "line_id bigint, delivery_id bigint, file_name string, line_number int, line string, reason string"
    )
    return Layer(spark, "bronze", tables, hidden={name: LINEAGE.names for name in BRONZE}).create()


def silver_layer(spark: SparkSession) -> Layer:
    """The six cleansed tables, the raw customer records that they stand for, and the loads' row counts."""
    tables = {name: _schema(schema, f"{LOAD_TS_COLUMN} timestamp") for name, schema in SILVER.items()}
    tables["customer_records"] = BRONZE["crm_cust_info"]
    tables["load_audit"] = T.StructType.fromDDL("table_name string, rows_loaded bigint, seconds double, load_ts timestamp")
    return Layer(spark, "silver", tables).create()


def gold_layer(spark: SparkSession) -> Layer:
    """The star schema, the fact by order year, and the customer keys that never change."""
    tables = {**GOLD, "fact_sales_by_year": _schema(GOLD["fact_sales"], "order_year int"), "fact_sales_clustered": GOLD["fact_sales"]}
    tables["customer_keys"] = T.StructType.fromDDL("customer_id bigint, customer_key bigint, first_delivery_id bigint")
    return Layer(spark, "gold", tables, partitions={"fact_sales_by_year": "order_year"}).create()


def _counts(rows: list[tuple], spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# --- bronze -------------------------------------------------------------------

def _with_lineage(rows: DataFrame) -> DataFrame:
    """Rows that come from no landed line get NULLs for it."""
    return rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in LINEAGE if f.name not in rows.columns})


def load_bronze_from_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Full refresh of bronze from the landing log, with row counts per table. Each
    kind of file is parsed for its table and once more for the rejected lines, so that
    nothing of the size of the log has to be held."""
    layer = bronze_layer(spark)
    run = layer.new_run()
    loaded = {name: layer.write(run, name, landing.ingest(lines, name)).count() for name in BRONZE_TABLES}
    rejects = layer.write(run, REJECTS, landing.ingest_rejects(lines))
    rejected = dict(rejects.groupBy(landing.source_table(F.col("file_name"))).count().collect())
    layer.publish(run, replaced=[*BRONZE_TABLES, REJECTS])
    rows = [(f"bronze.{name}", loaded[name], rejected.get(name, 0)) for name in BRONZE_TABLES]
    return _counts(rows, spark, "table_name string, rows_loaded bigint, rows_rejected bigint")


def load_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of bronze from the CSV files in ``folder``, with row counts per file."""
    lines = read_csv_files(spark, folder)
    load_bronze_from_lines(spark, lines)
    return file_counts(lines)


def load_bronze_from_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Replace the six bronze tables by raw extracts that have their types already."""
    layer = bronze_layer(spark)
    run = layer.new_run()
    for name in BRONZE_TABLES:
        layer.write(run, name, _with_lineage(tables[name]))
    layer.publish(run, replaced=BRONZE_TABLES)


def truncate_bronze(spark: SparkSession) -> DataFrame:
    """Empty the six bronze tables, keeping their definitions."""
    load_bronze_from_tables(spark, {name: spark.createDataFrame([], BRONZE[name]) for name in BRONZE_TABLES})
    tables = [spark.table(f"bronze.{name}") for name in BRONZE_TABLES]
    rows = [(f"bronze.{name}", t.count(), len(t.columns)) for name, t in zip(BRONZE_TABLES, tables)]
    return _counts(rows, spark, "table_name string, row_count bigint, column_count int")


def _not_in(rows: DataFrame, known: DataFrame) -> DataFrame:
    return rows.join(known.select(*LINEAGE.names), LINEAGE.names, "left_anti")


def append_landed_lines(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Add the landed lines of one kind of file to their bronze table, and those that
    don't load to the rejects. Lines that are there already are not added again."""
    layer = bronze_layer(spark)
    run = layer.new_run()
    parsed = landing.parse_kind(lines, table)
    layer.write(run, table, _not_in(landing.loaded(parsed, table), layer.stored(table)))
    layer.write(run, REJECTS, _not_in(landing.rejected(parsed), layer.stored(REJECTS)))
    layer.publish(run, extended=[table, REJECTS])


def append_rejects(spark: SparkSession, lines: DataFrame) -> None:
    """Add all landed lines that don't load to the rejects, each once."""
    layer = bronze_layer(spark)
    run = layer.new_run()
    layer.write(run, REJECTS, _not_in(landing.ingest_rejects(lines), layer.stored(REJECTS)))
    layer.publish(run, extended=[REJECTS])


def archive_bronze(spark: SparkSession, bronze: dict[str, DataFrame]) -> DataFrame:
    """Add every bronze table to its history, stamped with the load's id and time, and
    count what was added. A load can be read alone by its id."""
    stamp = "load_id string, loaded_at timestamp"
    layer = Layer(spark, "bronze_history", {name: _schema(BRONZE[name], stamp) for name in BRONZE_TABLES}).create()
    run, now = layer.new_run(), datetime.now()
    stamps = {"load_id": F.lit(run), "loaded_at": F.lit(now)}
    rows = [
        (f"bronze_history.{name}", run, now, layer.write(run, name, bronze[name].withColumns(stamps)).count())
        for name in BRONZE_TABLES
    ]
    layer.publish(run, extended=BRONZE_TABLES)
    return _counts(rows, spark, "table_name string, load_id string, loaded_at timestamp, row_count bigint")


# --- silver -------------------------------------------------------------------

def write_silver(
    layer: Layer, run: str, bronze: dict[str, DataFrame], names: list[str], load_ts: datetime, as_of=None,
    watched: dict[str, Observation] | None = None, measures: dict[str, dict[str, Column]] | None = None,
) -> list[tuple]:
    """Write cleansed tables without publishing them; name, rows, seconds and ``load_ts`` of each.

    ``measures`` has named aggregates for tables. Like the row counts they are taken while the rows
    are written, and ``watched`` receives them.
    """
    jobs, audit = build_silver(bronze, as_of), []
    for name in names:
        start = time.perf_counter()
        try:
            rows = jobs[name]
            if name == "crm_cust_info":
                records = latest_customer_records(bronze[name])
                rows = cleansed_customers(layer.write(run, "customer_records", records))
            seen = Observation(f"{name}-{run}")
            taken = [c.alias(n) for n, c in (measures or {}).get(name, {}).items()]
            rows = rows.withColumn(LOAD_TS_COLUMN, F.lit(load_ts)).observe(seen, F.count(F.lit(1)).alias("rows"), *taken)
            layer.write(run, name, rows)
            written = seen.get["rows"]
            if watched is not None:
                watched[name] = seen
        except Exception as error:
            raise RuntimeError(f"silver load failed on silver.{name}: {error}") from error
        audit.append((f"silver.{name}", written, round(time.perf_counter() - start, 3), load_ts))
    return audit


def load_silver(spark: SparkSession, bronze: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Replace all six silver tables, with one load time in each row, and say how many
    rows each has. An error names the table it hit; nothing is published then."""
    layer = silver_layer(spark)
    run = layer.new_run()
    audit = write_silver(layer, run, bronze, SILVER_TABLES, datetime.now().replace(microsecond=0), as_of)
    counts = layer.write(run, "load_audit", spark.createDataFrame(audit, layer.tables["load_audit"]))
    layer.publish(run, replaced=[*SILVER_TABLES, "customer_records"], extended=["load_audit"])
    return counts


def resume_silver_load(spark: SparkSession, bronze: dict[str, DataFrame], written: int) -> DataFrame:
    """A load that stops after it wrote ``written`` tables, and its restart: the counts of the latter."""
    layer = silver_layer(spark)
    write_silver(layer, layer.new_run(), bronze, SILVER_TABLES[:written], datetime.now())
    return load_silver(spark, bronze).select("table_name", "rows_loaded")


def silver_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The silver tables as published now, without the load time."""
    layer = silver_layer(spark)
    return {name: layer.stored(name).drop(LOAD_TS_COLUMN) for name in SILVER_TABLES}


def merge_customers(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """The latest record per customer of both.

    Only customers in the delivery are compared; all other records pass. The rule is a
    total order, so merging in any order or any number of times gives the same as one
    pass over all records.
    """
    columns = BRONZE["crm_cust_info"].names
    delivered = delivered.select(*columns).filter("cst_id IS NOT NULL")
    touched = delivered.select("cst_id").distinct()
    untouched = current.join(touched, "cst_id", "left_anti").select(*columns)
    compared = current.join(touched, "cst_id", "left_semi").select(*columns).unionByName(delivered)
    return untouched.unionByName(latest_customer_records(compared))


def _publish_customers(layer: Layer, run: str, records: DataFrame) -> DataFrame:
    """Replace ``silver.crm_cust_info`` by what ``records`` give, and return its rows."""
    kept = layer.write(run, "customer_records", records)
    cleansed = cleansed_customers(kept).withColumn(LOAD_TS_COLUMN, F.lit(datetime.now().replace(microsecond=0)))
    rows = layer.write(run, "crm_cust_info", cleansed)
    layer.publish(run, replaced=["customer_records", "crm_cust_info"])
    return rows.drop(LOAD_TS_COLUMN)


def upsert_customers(spark: SparkSession, delivered: DataFrame) -> DataFrame:
    """Merge raw customer records into ``silver.crm_cust_info``, and return its rows."""
    layer = silver_layer(spark)
    return _publish_customers(layer, layer.new_run(), merge_customers(layer.stored("customer_records"), delivered))


def replace_customers(spark: SparkSession, bronze_customers: DataFrame) -> DataFrame:
    """Start ``silver.crm_cust_info`` anew from raw records, as a first load, and return its rows."""
    layer = silver_layer(spark)
    return _publish_customers(layer, layer.new_run(), latest_customer_records(bronze_customers))


# --- gold ---------------------------------------------------------------------

def publish_gold(spark: SparkSession, silver: dict[str, DataFrame]) -> DataFrame:
    """Replace the three gold relations together, from one state of silver, and count their rows
    while they are written. The fact is built from the written dimensions, so its keys match them."""
    layer = gold_layer(spark)
    run = layer.new_run()
    seen = {name: Observation(f"{name}-{run}") for name in GOLD_TABLES}

    def save(name: str, rows: DataFrame) -> DataFrame:
        return layer.write(run, name, rows.observe(seen[name], F.count(F.lit(1)).alias("rows")))

    save("fact_sales", build_gold(silver, save).fact_sales)
    layer.publish(run, replaced=GOLD_TABLES)
    rows = [(f"gold.{name}", seen[name].get["rows"]) for name in GOLD_TABLES]
    return _counts(rows, spark, "relation_name string, row_count bigint")


def published_star(spark: SparkSession) -> StarSchema:
    """The gold relations as published now."""
    layer = gold_layer(spark)
    return StarSchema(*[layer.stored(name) for name in GOLD_TABLES])


def write_fact_by_year(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Replace ``gold.fact_sales_by_year``, partitioned by order year so that reports
    read only the years they need, and count the rows of each year."""
    layer = gold_layer(spark)
    run = layer.new_run()
    written = layer.write(run, "fact_sales_by_year", fact.withColumn("order_year", F.year("order_date")))
    layer.publish(run, replaced=["fact_sales_by_year"])
    return written.groupBy("order_year").agg(F.count(F.lit(1)).alias("row_count"))


def write_fact_clustered(spark: SparkSession, star: StarSchema, lines: DataFrame) -> DataFrame:
    """Replace ``gold.fact_sales_clustered``, laid out for filters on date, customer or product, and
    return its rows with the ``file_name`` of each.

    The ranges come from the dimensions' keys and the dates of the cleansed order ``lines``, so the fact
    needs no copy to measure them on. There are 96 files or more, so that most can be skipped, but none
    for fewer than 500 rows. Files are sorted by date and order, which makes them smaller.
    """
    layer = gold_layer(spark)
    run = layer.new_run()
    cuts = {
        **range_cuts(lines.select(F.col("sls_order_dt").alias("order_date")), ["order_date"]),
        **range_cuts(star.dim_customers, ["customer_key"]),
        **range_cuts(star.dim_products, ["product_key"]),
    }
    rows = lines.count()
    if rows < 96 * 500:  # a few lines may match many rows of the dimensions
        rows = star.fact_sales.count()
    files = max(1, min(96, rows // 500), rows // 4_000_000)
    laid_out = clustered(star.fact_sales, list(cuts), files, cuts).sortWithinPartitions("order_date", "order_number")
    written = layer.write(run, "fact_sales_clustered", laid_out)
    layer.publish(run, replaced=["fact_sales_clustered"])
    return written.select("*", F.col("_metadata.file_name").alias("file_name"))


def add_customer_keys(spark: SparkSession, records: DataFrame, first_load: bool = False) -> DataFrame:
    """Give customers that have none yet a surrogate key in ``gold.customer_keys``, and return the table.

    ``records`` has ``cst_id``, and ``delivered_at`` and ``delivery_id`` of the load that
    holds it (NULL: before all others). New keys follow the greatest one so far, in the
    order of the loads and within a load of the ids. So loads can come one by one or
    together. ``first_load`` starts with an empty table.
    """
    layer = gold_layer(spark)
    known = spark.createDataFrame([], layer.tables["customer_keys"]) if first_load else layer.stored("customer_keys")
    load = F.struct(F.col("delivered_at").alias("at"), F.col("delivery_id").alias("id"))
    first = records.filter("cst_id IS NOT NULL").groupBy("cst_id").agg(F.min(load).alias("load"))
    new = first.join(known, first.cst_id == known.customer_id, "left_anti").select(
        F.col("load.at").isNotNull().alias("later"), "load.at", F.col("load.id").alias("first_delivery_id"),
        F.col("cst_id").alias("customer_id"),
    )
    greatest = known.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    keyed = dense_key(new, ["later", "at", "first_delivery_id", "customer_id"], "place")
    keyed = keyed.select("customer_id", (F.col("place") + greatest).alias("customer_key"), "first_delivery_id")
    run = layer.new_run()
    layer.write(run, "customer_keys", keyed)
    if first_load:
        layer.publish(run, replaced=["customer_keys"])
    else:
        layer.publish(run, extended=["customer_keys"])
    return layer.stored("customer_keys")


# --- enforced limits ------------------------------------------------------------

def load_enforced(spark: SparkSession, bronze: dict[str, DataFrame]) -> DataFrame:
    """Load bronze and silver into tables that declare the limit on text, and count rows.

    Spark refuses to write longer text into these tables. Raw rows that have any are
    written whole to ``enforced_bronze.refused_<table>``; silver is built from the others.
    Each table is replaced.
    """
    counts = []

    def replace(layer: str, name: str, rows: DataFrame, columns: str) -> DataFrame:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/enforced_{layer}/{name}"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS enforced_{layer}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS enforced_{layer}.{name} ({columns}) USING parquet LOCATION '{folder}'")
        rows.write.insertInto(f"enforced_{layer}.{name}", overwrite=True)
        return spark.table(f"enforced_{layer}.{name}")

    accepted = {}
    for name in BRONZE_TABLES:
        lengths = [F.coalesce(F.char_length(c), F.lit(0)) for c in text_columns(BRONZE[name])]
        fits = F.greatest(*lengths, F.lit(0)) <= VARCHAR_LIMIT
        rows = bronze[name].select(*BRONZE[name].names)
        accepted[name] = replace("bronze", name, rows.filter(fits), ddl(BRONZE[name]))
        refused = replace("bronze", f"refused_{name}", rows.filter(~fits), ddl(BRONZE[name], varchar=False))
        counts.append(("bronze", name, accepted[name].count(), refused.count()))
    now = F.lit(datetime.now().replace(microsecond=0))
    for name, rows in build_silver(accepted).items():
        columns = f"{ddl(SILVER[name])}, {LOAD_TS_COLUMN} timestamp"
        loaded = replace("silver", name, rows.withColumn(LOAD_TS_COLUMN, now), columns)
        counts.append(("silver", name, loaded.count(), 0))
    return _counts(counts, spark, "layer string, table_name string, rows_loaded bigint, rows_refused bigint")


# --- quality ------------------------------------------------------------------

class QualityCheckFailed(RuntimeError):
    """Raised by a strict quality run when a check found rows."""

    def __init__(self, failed: list[str]):
        super().__init__(f"quality checks failed: {', '.join(failed)}")
        self.failed = failed


def record_quality(spark: SparkSession, summary: DataFrame, strict: bool = False) -> DataFrame:
    """Add one run of the quality summary to ``quality.summary`` and return it. Failed
    checks give a warning in the log, and :class:`QualityCheckFailed` when ``strict``."""
    columns = "check_id string, bad_rows bigint, passed boolean, checked_at timestamp, run_id string"
    layer = Layer(spark, "quality", {"summary": T.StructType.fromDDL(columns)}).create()
    run = layer.new_run()
    stamps = {"checked_at": F.lit(datetime.now().replace(microsecond=0)), "run_id": F.lit(run)}
    written = layer.write(run, "summary", summary.withColumns(stamps)).drop(*stamps)
    layer.publish(run, extended=["summary"])
    failed = sorted(r.check_id for r in written.filter("NOT passed").collect())
    if failed:
        log.warning("quality checks failed: %s", ", ".join(failed))
        if strict:
            raise QualityCheckFailed(failed)
    return written


# --- end to end ---------------------------------------------------------------

def refresh(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Bronze from the landing log, silver, gold and the quality suite, in that order,
    with row counts. A failing step stops the run, so later layers keep what they had;
    failed quality checks are only recorded."""
    bronze_counts = load_bronze_from_lines(spark, lines)
    layer = bronze_layer(spark)
    bronze = {name: layer.stored(name).drop(*LINEAGE.names) for name in BRONZE_TABLES}
    silver_counts = load_silver(spark, bronze)
    silver = silver_tables(spark)
    gold_counts = publish_gold(spark, silver)
    record_quality(spark, quality.summary(bronze, silver, published_star(spark)))
    counts = [
        ("bronze", bronze_counts, "table_name", "rows_loaded"),
        ("silver", silver_counts, "table_name", "rows_loaded"),
        ("gold", gold_counts, "relation_name", "row_count"),
    ]
    rows = [(name, r[table], r[n]) for name, df, table, n in counts for r in df.collect()]
    return _counts(rows, spark, "layer string, table_name string, row_count bigint")
