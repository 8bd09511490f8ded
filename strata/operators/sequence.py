"""Positions of kept rows inside very large ordered groups.

A window ``PARTITION BY group ORDER BY seq`` puts a whole group into one task,
which fails when one group (one delivered file) holds a large share of all rows.
Here a group is cut into blocks of ``block_rows`` consecutive ``seq`` values:
each block is numbered by its own window (bounded size), and a running sum over
per-block counts (one small row per block) gives each block's offset. The result
equals the plain window's ``row_number`` over the kept rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1_000_000


def kept_position(
    df: DataFrame,
    group: str,
    seq: str,
    keep: str,
    out: str = "position",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``out``: 1-based rank of each row with ``keep`` true among the kept rows
    of its ``group`` ordered by integer ``seq`` (distinct within a group); NULL on
    rows not kept."""
    blocked = df.withColumn("__block", F.floor(F.col(seq) / F.lit(block_rows)))
    counts = blocked.filter(F.col(keep)).groupBy(group, "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    in_block = Window.partitionBy(group, "__block", keep).orderBy(seq)
    return (
        blocked.join(offsets, [group, "__block"], "left")
        .withColumn(
            out,
            F.when(F.col(keep), F.col("__offset") + F.row_number().over(in_block)),
        )
        .drop("__block", "__offset")
    )
