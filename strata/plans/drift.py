"""Summaries of delivered files that can be merged, to notice when a source changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.layers import Layer
from strata.schemas import BRONZE
from strata.sources import landing

PROFILES = (
    "delivery_id bigint, delivered_at timestamp_ntz, source_table string, column_name string, row_count bigint, "
    "null_count bigint, distinct_values binary, numbers binary"
)
#: Size of the distinct-value sketches, as a power of 2 (standard error 0.8 %), and of the quantile sketches (rank error 0.4 %).
DISTINCT_SIZE, QUANTILE_SIZE = 14, 800


def delivery_profiles(lines: DataFrame) -> DataFrame:
    """One row for each delivery and column: its counts, and sketches of its distinct values and its integers."""
    arrivals = lines.select("delivery_id", "delivered_at").distinct()
    cells = []
    for table, schema in BRONZE.items():
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"),
                (F.col(f.name) if isinstance(f.dataType, (T.IntegerType, T.LongType)) else F.lit(None)).cast("bigint").alias("number"),
            )
            for f in schema
        ]
        cells.append(landing.ingest(lines, table).select("delivery_id", F.lit(table).alias("source_table"), F.inline(F.array(*columns))))
    profiles = reduce(DataFrame.unionAll, cells).groupBy("delivery_id", "source_table", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("value").isNull()).alias("null_count"),
        F.hll_sketch_agg("value", DISTINCT_SIZE).alias("distinct_values"), F.kll_sketch_agg_bigint("number", QUANTILE_SIZE).alias("numbers"),
    )
    return profiles.join(arrivals, "delivery_id")


def estimates(distinct_values: str, numbers: str) -> tuple[Column, Column]:
    """The number of distinct values, and the median (NULL without integers), from sketches."""
    some = F.kll_sketch_get_n_bigint(numbers) > 0
    distinct = F.coalesce(F.hll_sketch_estimate(distinct_values), F.lit(0)).cast("double")
    return distinct, F.when(some, F.kll_sketch_get_quantile_bigint(F.when(some, F.col(numbers)), F.lit(0.5)))


def profile_of(profiles: DataFrame) -> DataFrame:
    """One profile for each table and column over all deliveries in ``profiles``, from their summaries alone."""
    merged = profiles.groupBy("source_table", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct_values").alias("d"), F.kll_merge_agg_bigint("numbers").alias("m"),
    )
    distinct, median = estimates("d", "m")
    return merged.select("source_table", "column_name", "row_count", "null_count", distinct.alias("distinct_estimate"), median.alias("median_estimate"))


def delivery_drift(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Store the summaries of all deliveries in ``quality.delivery_profiles``, and set each beside all earlier ones of its kind.

    The earlier deliveries are profiled by merging their summaries in order, so no line is
    read again. Distinct counts and medians are estimates.
    """
    layer = Layer(spark, "quality", {"delivery_profiles": T.StructType.fromDDL(PROFILES)}).create()
    run = layer.new_run()
    stored = layer.write(run, "delivery_profiles", delivery_profiles(lines))
    layer.publish(run, replaced=["delivery_profiles"])
    earlier = Window.partitionBy("source_table", "column_name").orderBy("delivered_at", "delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    compared = stored.withColumns(
        {
            "earlier_rows": F.coalesce(F.sum("row_count").over(earlier), F.lit(0)),
            "earlier_nulls": F.coalesce(F.sum("null_count").over(earlier), F.lit(0)),
            "earlier_values": F.hll_union_agg("distinct_values").over(earlier),
            "earlier_numbers": F.kll_merge_agg_bigint("numbers").over(earlier),
        }
    )
    distinct, median = estimates("distinct_values", "numbers")
    earlier_distinct, earlier_median = estimates("earlier_values", "earlier_numbers")
    return compared.select(
        "delivery_id", "column_name", "row_count", "null_count", distinct.alias("distinct_estimate"), median.alias("median_estimate"),
        F.col("earlier_rows").alias("earlier_row_count"), F.col("earlier_nulls").alias("earlier_null_count"),
        earlier_distinct.alias("earlier_distinct_estimate"), earlier_median.alias("earlier_median_estimate"),
    )
