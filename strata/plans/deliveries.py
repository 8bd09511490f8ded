"""Per-delivery accounting of the landing log: loaded and rejected lines, and
which deliveries repeat an earlier one.

A delivery repeats another when it loads the same bronze table and holds exactly
the same data lines in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import yyyymmdd_to_date
from strata.operators.materialize import materialize
from strata.operators.sequence import kept_position
from strata.sources import landing

SUMMARY_COLUMNS = [
    "delivery_id", "file_name", "delivered_at", "source_table",
    "data_lines", "loaded_rows", "rejected_rows", "repeat_of",
]


def line_outcomes(lines: DataFrame) -> DataFrame:
    """(delivery_id, loaded) for every data line, as the ingests and the
    quarantine split them."""
    parts = [landing.unknown_kind_lines(lines).select("delivery_id", F.lit(False).alias("loaded"))]
    for table in landing.FILE_KINDS.values():
        parsed = landing.parse_kind(lines, table)
        parts.append(parsed.select("delivery_id", F.col("reason").isNull().alias("loaded")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeats(lines: DataFrame) -> DataFrame:
    """(delivery_id, repeat_of) for each delivery that repeats an earlier one: the earliest of those.

    Deliveries to the same table whose line counts and sums of line hashes agree hold the
    same lines, in some order, unless hashes collide. Only their lines are numbered, for sums
    that depend on the order, and compared.
    """
    data = landing.with_line_text(lines)

    def sums(*of: str) -> list[Column]:
        hashes = [F.xxhash64(F.lit(seed), *of).cast("decimal(38,0)") for seed in (1, 2)]
        return [F.sum(F.when(F.col("is_data"), h)).alias(f"sum{i}") for i, h in enumerate(hashes)]

    prints = data.groupBy("delivery_id", "delivered_at", landing.source_table(F.col("file_name")).alias("source_table")).agg(
        F.count_if("is_data").alias("data_lines"), *sums("text")
    )
    alike = Window.partitionBy("source_table", "data_lines", "sum0", "sum1")
    # Written, as the lines are read again for the few deliveries found here.
    same_lines = materialize(prints.filter("source_table IS NOT NULL").withColumn("n", F.count(F.lit(1)).over(alike)).filter("n > 1"))
    numbered = kept_position(data.join(same_lines, "delivery_id", "left_semi"), "delivery_id", "line_number", "is_data")
    numbered = numbered.filter("is_data").select("delivery_id", "position", "text", "is_data")
    in_order = same_lines.drop("sum0", "sum1").join(numbered.groupBy("delivery_id").agg(*sums("position", "text")), "delivery_id", "left")
    first = F.first(F.struct("delivered_at", "delivery_id")).over(alike.orderBy("delivered_at", "delivery_id"))
    candidates = materialize(
        in_order.withColumn("first", first)
        .filter("first.delivered_at < delivered_at")
        .select("delivery_id", F.col("first.delivery_id").alias("repeat_of"), "data_lines")
    )
    numbered = numbered.drop("is_data")
    originals = numbered.toDF("repeat_of", "position", "original")
    equal = (
        candidates.join(numbered, "delivery_id")
        .join(originals, ["repeat_of", "position"])
        .filter("text = original")
        .groupBy("delivery_id", "repeat_of", "data_lines")
        .agg(F.count(F.lit(1)).alias("equal"))
        .filter("equal = data_lines")
    )
    empty = candidates.filter("data_lines = 0")
    return equal.select("delivery_id", "repeat_of").union(empty.select("delivery_id", "repeat_of"))


def delivery_summary(lines: DataFrame) -> DataFrame:
    """One row per delivery: file, arrival, target table, data lines, loaded and
    rejected counts, and the earliest earlier delivery it repeats."""
    deliveries = lines.select("delivery_id", "file_name", "delivered_at").distinct().withColumn(
        "source_table", landing.source_table(F.col("file_name"))
    )
    counts = line_outcomes(lines).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("loaded"), 1)).alias("loaded_rows"),
        F.count(F.when(~F.col("loaded"), 1)).alias("rejected_rows"),
    )
    return (
        deliveries.join(counts, "delivery_id", "left")
        .join(repeats(lines), "delivery_id", "left")
        .select(
            "delivery_id", "file_name", "delivered_at", "source_table",
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
            F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
            F.col("repeat_of").cast("bigint"),
        )
    )


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Quarantined lines counted per target table and reason, with the number of
    deliveries they came from, to show which rule rejects most of what lands."""
    rejects = landing.ingest_rejects(lines)
    return rejects.groupBy(
        landing.source_table(F.col("file_name")).alias("source_table"), "reason"
    ).agg(
        F.count(F.lit(1)).alias("rejected_lines"),
        F.countDistinct("delivery_id").alias("deliveries"),
    )


def late_order_lines(lines: DataFrame) -> DataFrame:
    """Per sales delivery, the lines that arrive after lines of newer orders were delivered.

    ``max_days_late`` is by how many days at most a line's order date lies before the
    latest one delivered earlier. Lines without a valid order date are never late.
    """
    sales = landing.parse_kind(lines, "crm_sales_details").filter("reason IS NULL")
    dated = materialize(
        sales.groupBy("delivery_id", "file_name", "delivered_at", yyyymmdd_to_date("sls_order_dt").alias("ordered"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    # One row for each delivered file, so that a single task can go through them in order.
    earlier = Window.orderBy("delivered_at", "delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = dated.groupBy("delivery_id", "delivered_at").agg(F.max("ordered").alias("newest"))
    newest = newest.select("delivery_id", F.max("newest").over(earlier).alias("newest_before"))
    late = F.col("ordered") < F.col("newest_before")
    return dated.join(newest, "delivery_id").groupBy("delivery_id", "file_name", "delivered_at").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(late, F.col("lines"))), F.lit(0)).alias("late_lines"),
        F.max(F.when(late, F.datediff("newest_before", "ordered"))).alias("max_days_late"),
    )


def file_counts(lines: DataFrame) -> DataFrame:
    """Loaded and rejected lines of each delivered file."""
    return delivery_summary(lines).select("delivery_id", "file_name", "source_table", "loaded_rows", "rejected_rows")
