"""Left joins in which no task gets all rows of a frequent key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has more than one in so many rows, and its rows are dealt into so many parts.
FREQUENT, PARTS = 1_000, 256
#: Rows of the left side for each task of a join, at most.
TASK_ROWS = 2_000_000


def frequent_values(rows: DataFrame, columns: list[str]) -> tuple[int, dict[str, list]]:
    """The number of rows, and of each column the values that more than one in ``FREQUENT`` rows have.

    They come from sketches of fixed size, so a value close to that share may be missing.
    """
    tops = [F.expr(f"approx_top_k(`{c}`, 100, 10000)").alias(c) for c in columns]
    found = rows.agg(F.count(F.lit(1)).alias("rows in all"), *tops).first()
    n = found["rows in all"]
    return n, {c: [t["item"] for t in found[c] or [] if t["item"] is not None and t["count"] * FREQUENT > n] for c in columns}


def spread_left_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, frequent: list, by: list[str], tasks: int = 0
) -> DataFrame:
    """``left`` with the columns of each row of ``right`` that has its key, or NULLs.

    Rows with a ``frequent`` key are dealt into parts by their columns ``by``, and meet a copy
    of its rows of ``right`` in each. Those without a key, which match nothing, are dealt too.
    ``tasks``: into how many the left side is cut, if the planner's choice would be too few.
    """
    part = F.pmod(F.xxhash64(*by), F.lit(PARTS)).cast("int")
    dealt = F.col(left_key).isNull() | F.col(left_key).isin(frequent)
    left = left.withColumn("__part", F.when(dealt, part).otherwise(0))
    if tasks:
        left = left.repartition(tasks, left_key, "__part")
    parts = F.when(F.col(right_key).isin(frequent), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    right = right.withColumn("__of", F.explode(parts) if frequent else F.lit(0))
    return left.join(right, (left[left_key] == right[right_key]) & (left["__part"] == right["__of"]), "left").drop("__part", "__of")
