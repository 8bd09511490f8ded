"""Exact cutoffs between groups of equal size, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialize import materialize


def group_cutoffs(values: DataFrame, groups: int) -> dict[str, list[int]]:
    """For each ``measure`` the ``groups`` - 1 values that cut its rows into groups of equal size.

    ``values`` has ``measure`` and ``value`` (bigint, not NULL). The k-th cutoff is the least
    value that k / ``groups`` of the rows don't exceed. So a value exceeds it exactly if at least
    this share of all rows has a lesser value, and equal values are never parted.

    Equal values are counted first. The counts are dealt into ranges and summed within each;
    the sums of the ranges before (one small row per range) complete them.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranged = materialize(counts.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()))
    along = Window.partitionBy("measure").orderBy("range")
    sums = (
        ranged.groupBy("measure", "range")
        .agg(F.sum("rows").alias("own"))
        .withColumn("before", F.sum("own").over(along) - F.col("own"))
        .withColumn("total", F.sum("own").over(Window.partitionBy("measure")))
    )
    within = F.sum("rows").over(Window.partitionBy("measure", "range").orderBy("value"))
    placed = ranged.withColumn("upto", within).join(sums, ["measure", "range"])
    reached = [
        F.min(F.when((F.col("before") + F.col("upto")) * groups >= F.col("total") * k, F.col("value"))) for k in range(1, groups)
    ]
    return {r.measure: r.cutoffs for r in placed.groupBy("measure").agg(F.array(*reached).alias("cutoffs")).collect()}
