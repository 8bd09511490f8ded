"""Silver kept up to date delivery by delivery, with what each delivery changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.history import keep_latest, latest_first
from strata.operators.materialize import materialize
from strata.plans import silver
from strata.plans.layers import Layer
from strata.schemas import BRONZE, LOAD_TS_COLUMN, SILVER, SILVER_TABLES
from strata.sources import landing

REJECTS = "load_rejects"
REPORT = ["delivery_id", "table_name", "rows_added", "rows_removed", "row_count"]
#: Raw rows that a later delivery may need again: the latest record of each customer, and all product versions.
RAW = {"crm_cust_info": "customer_records", "crm_prd_info": "product_records"}
ARRIVAL = "struct<delivered_at:timestamp_ntz,delivery_id:bigint>"


def delivery_layer(spark: SparkSession, name: str) -> Layer:
    """The silver tables, the raw rows behind two of them, the rejected lines, and a report row for each delivery."""
    stamp = T.StructField(LOAD_TS_COLUMN, T.TimestampType())
    tables = {table: T.StructType([*schema.fields, stamp]) for table, schema in SILVER.items()}
    tables |= {raw: BRONZE[table] for table, raw in RAW.items()}
    tables[REJECTS] = T.StructType.fromDDL(
        "line_id bigint, delivery_id bigint, file_name string, line_number int, line string, reason string"
    )
    tables["deliveries"] = T.StructType.fromDDL(
        "delivery_id bigint, table_name string, rows_added bigint, rows_removed bigint, row_count bigint"
    )
    return Layer(spark, name, tables).create()


def customer_spans(records: DataFrame) -> DataFrame:
    """Raw records that were some customer's latest one, ``since`` one arrival ``until`` another.

    ``records`` has raw customer records with their ``arrival``. A record counts from its arrival
    if the latest-record rule prefers it to all that came before or with it.
    """
    columns = BRONZE["crm_cust_info"].names
    rule = "cst_create_date", silver.CUSTOMER_TIE_BREAK
    best = keep_latest(records.filter("cst_id IS NOT NULL"), ["cst_id", "arrival"], *rule)
    place = F.row_number().over(Window.partitionBy("cst_id").orderBy(*latest_first(columns, ["cst_id"], *rule), "arrival"))
    history = Window.partitionBy("cst_id").orderBy("arrival")
    kept = best.withColumn("place", place).withColumn("best", F.min("place").over(history)).filter("place = best")
    return kept.select(*columns, F.col("arrival").alias("since"), F.lead("arrival").over(history).alias("until"))


def product_spans(records: DataFrame) -> DataFrame:
    """Silver rows of products, ``since`` one arrival ``until`` another, from raw versions with their ``arrival``.

    A new version only changes rows of its own source key, so a key's versions are cleansed anew
    for the arrivals that brought any of them, and for no others.
    """
    loads = records.select(F.col("prd_key").alias("key"), F.col("arrival").alias("since")).distinct()
    loads = loads.withColumn("until", F.lead("since").over(Window.partitionBy("key").orderBy("since")))
    as_of = records.join(loads, F.expr("prd_key <=> key AND (arrival IS NULL OR arrival <= since)"))
    return silver.crm_prd_info(as_of, group=["prd_key", "since"], keep=["since", "until"])


def changes(spans: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that each arrival added to a table and removed from it. A row that goes and comes at once counts as neither."""

    def event(at: str, n: int) -> Column:
        return F.struct(F.col(at).alias("arrival"), F.lit(n).alias("n"))

    events = spans.select(*columns, F.inline(F.array(event("since", 1), event("until", -1)))).filter("arrival IS NOT NULL")
    net = events.groupBy("arrival", *columns).agg(F.sum("n").alias("n"))
    return net.groupBy("arrival.delivery_id").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("rows_removed")
    )


def _load(layer: Layer, lines: DataFrame, pending: DataFrame, as_of: str | None) -> None:
    """Bring all tables up to date with the pending deliveries and publish them, with the report, in one step."""
    run, stamp = layer.new_run(), F.lit(datetime.now().replace(microsecond=0))
    replaced, extended, counted = [], ["deliveries"], []
    own = lines.drop("delivered_at").join(pending.select("delivery_id", "delivered_at"), "delivery_id")
    rejects = None
    for table in [r.table_name for r in pending.select("table_name").distinct().collect()]:
        parsed = materialize(landing.parse_kind(own, table))
        refused = landing.rejected(parsed)
        rejects = refused if rejects is None else rejects.unionByName(refused)
        loaded = parsed.filter("reason IS NULL").select(
            *BRONZE[table].names, F.struct("delivered_at", "delivery_id").alias("arrival")
        )
        names = SILVER[table].names
        if table in RAW:
            before = layer.stored(RAW[table]).withColumn("arrival", F.lit(None).cast(ARRIVAL))
            records = materialize(before.unionByName(loaded))
            if table == "crm_cust_info":
                spans = materialize(customer_spans(records))
                records = spans.filter("until IS NULL")
                spans = silver.cleansed_customers(spans, keep=["since", "until"])
            else:
                spans = materialize(product_spans(records))
            layer.write(run, RAW[table], records)
            layer.write(run, table, spans.filter("until IS NULL").withColumn(LOAD_TS_COLUMN, stamp))
            counted.append(changes(spans, names))
            replaced += [RAW[table], table]
        else:
            # These are cleansed row by row: a delivery adds its rows and changes no others.
            cleansed = silver.erp_cust_az12(loaded, as_of) if table == "erp_cust_az12" else silver.JOBS[table](loaded)
            layer.write(run, table, cleansed.withColumn(LOAD_TS_COLUMN, stamp))
            added = loaded.groupBy("arrival.delivery_id").agg(F.count(F.lit(1)).alias("rows_added"))
            counted.append(added.withColumn("rows_removed", F.lit(0).cast("bigint")))
            extended.append(table)
    layer.write(run, REJECTS, rejects)
    changed = counted[0]
    for more in counted[1:]:
        changed = changed.unionByName(more)
    known = layer.stored("deliveries").groupBy("table_name").agg(F.sum(F.col("rows_added") - F.col("rows_removed")).alias("held"))
    report = pending.withColumn("table_name", F.concat(F.lit("silver."), "table_name"))
    report = report.join(changed, "delivery_id", "left").join(known, "table_name", "left").fillna(0, ["rows_added", "rows_removed", "held"])
    so_far = F.sum(F.col("rows_added") - F.col("rows_removed")).over(
        Window.partitionBy("table_name").orderBy("delivered_at", "delivery_id")
    )
    layer.write(run, "deliveries", report.withColumn("row_count", F.col("held") + so_far))
    layer.publish(run, replaced=replaced, extended=[*extended, REJECTS])


def load_deliveries(spark: SparkSession, lines: DataFrame, name: str, as_of: str | None = None, at_once: int | None = None) -> DataFrame:
    """Bring the silver tables in the namespace ``name`` up to date with the landing log; what each delivery so far changed.

    After each delivery a table equals what a full load of all deliveries up to it would give.
    Deliveries count by arrival, then id; one that turns up after later ones were loaded counts as
    arriving then. Those not loaded yet are worked off in one pass over their lines, or ``at_once``
    of them at a time; either way the report is the same. Each pass reads only the new lines and
    the raw rows that they may replace, and publishes all tables and the report together: a pass
    that stops earlier changes nothing, and the next call starts with the same deliveries.

    Files of unknown kinds are left out. ``as_of`` is the date after which birth dates are dropped.
    """
    layer = delivery_layer(spark, name)
    arrived = (
        lines.withColumn("table_name", landing.source_table(F.col("file_name")))
        .filter("table_name IS NOT NULL")
        .groupBy("delivery_id")
        .agg(F.min("table_name").alias("table_name"), F.min("delivered_at").alias("delivered_at"))
    )
    while True:
        pending = arrived.join(layer.stored("deliveries"), "delivery_id", "left_anti")
        if at_once:
            pending = pending.orderBy("delivered_at", "delivery_id").limit(at_once)
        pending = materialize(pending)
        if pending.isEmpty():
            return layer.stored("deliveries").select(*REPORT)
        _load(layer, lines, pending, as_of)


def delivered_tables(spark: SparkSession, name: str) -> dict[str, DataFrame]:
    """The silver tables in the namespace ``name`` as of the last delivery loaded, without the load time."""
    layer = delivery_layer(spark, name)
    return {table: layer.stored(table).drop(LOAD_TS_COLUMN) for table in SILVER_TABLES}
