"""Record-history operators: keep the latest record per key, end-date versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame,
    key: str | Sequence[str],
    latest: str,
    tie_break: Sequence[str],
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``latest`` value, where a NULL
    ``latest`` counts as later than any value; remaining ties go to the smallest
    ``tie_break`` values, then the smallest values of the other columns in schema
    order (ascending, NULLs last, binary text order), so the pick depends on row
    content only.

    Written as ``row_number() = 1`` over the key, which Spark plans as a partial
    per-task group limit before the shuffle and a final one after it: a key
    holding a large share of all rows reaches the shuffle as one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*latest_first(df.columns, keys, latest, tie_break)))
    return df.withColumn("_latest_rank", rank).filter(F.col("_latest_rank") == 1).drop("_latest_rank")


def latest_first(columns: Sequence[str], keys: Sequence[str], latest: str, tie_break: Sequence[str]) -> list[Column]:
    """The order in which :func:`keep_latest` prefers the records of a key."""
    rest = [c for c in columns if c not in (*keys, latest, *tie_break)]
    return [F.col(latest).desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in [*tie_break, *rest]]


def version_end_date(
    df: DataFrame,
    group: Sequence[str],
    start: str,
    order_after: Sequence[str],
    out: str,
) -> DataFrame:
    """Add ``out``: the next version's ``start`` minus one day, as a date.

    Versions are the rows sharing ``group`` (NULLs are equal), ordered
    by ``start`` ascending with NULL last, then ``order_after`` ascending NULLs last.
    The last version, or one whose successor has a NULL start, gets NULL.
    """
    order = [F.col(start).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in order_after]
    w = Window.partitionBy(*group).orderBy(*order)
    nxt = F.lead(F.col(start)).over(w)
    return df.withColumn(out, F.date_sub(nxt.cast("date"), 1))
