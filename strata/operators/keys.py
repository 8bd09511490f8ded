"""Dense surrogate keys 1..N in a global order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

#: ``monotonically_increasing_id`` holds the partition above this bit and the row's place below it.
PLACE_BITS = 33


def dense_key(df: DataFrame, order_by: Sequence[str], key_name: str) -> DataFrame:
    """Prepend ``key_name`` (bigint): 1..N over all rows, ordered by ``order_by``
    ascending with NULLs last, text in binary order. Rows equal in ``order_by`` are
    numbered by their remaining columns in schema order, so the numbering depends on
    content only; fully equal rows are interchangeable.

    A window without PARTITION BY would sort all rows in one task. Here they are dealt
    into ranges, sorted and written once, each with its range and its place there; the
    number of rows in the ranges before (one small row per range) completes the key.
    """
    order = [F.asc_nulls_last(c) for c in [*order_by, *(c for c in df.columns if c not in order_by)]]
    placed = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.monotonically_increasing_id().alias("__id"))
        .select(
            *df.columns,
            F.shiftright("__id", PLACE_BITS).alias("__range"),
            F.col("__id").bitwiseAND((1 << PLACE_BITS) - 1).alias("__place"),
        )
    )
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("__range")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select("__range", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    )
    key = (F.col("__before") + F.col("__place") + 1).cast("bigint").alias(key_name)
    return placed.join(before, "__range").select(key, *df.columns)
