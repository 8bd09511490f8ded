"""Generic data-quality operators. Each returns the offending rows (or groups) as a
DataFrame, so a check is a query like any other and its row count is its verdict."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import untrimmed
from strata.operators.materialize import materialize


def null_or_duplicate(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Groups of ``key`` (NULLs one group) with more than one row or a NULL key.
    Aggregates partially on the map side, so a hot key costs one row per task."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return g.filter((F.col(count_name) > 1) | F.col(key).isNull())


def duplicates(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Groups of ``key`` (NULLs one group) with more than one row."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return g.filter(F.col(count_name) > 1)


def any_untrimmed(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` has leading or trailing spaces; NULLs never qualify."""
    return reduce(lambda a, b: a | b, [F.coalesce(untrimmed(c), F.lit(False)) for c in cols])


def untrimmed_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` differs from itself with edge spaces removed."""
    return df.filter(any_untrimmed(cols))


def domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, NULL included as one value."""
    return df.select(col).distinct()


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true (NULL counts as not true)."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def orphans(
    fact: DataFrame,
    links: Sequence[tuple[str, DataFrame, str]],
) -> DataFrame:
    """Fact rows where some ``(fact_col, dim, dim_col)`` link finds no
    dimension row; a NULL fact key never matches.

    The distinct keys of the fact are looked up in the dimensions, and only those that are
    missing, mostly few, meet the fact rows again. So rows of a frequent key stay where they are.
    """
    keys = materialize(fact.select(*[fact_col for fact_col, _, _ in links]))
    out = fact
    flags = []
    for i, (fact_col, dim, dim_col) in enumerate(links):
        key, flag = f"_key{i}", f"_lost{i}"
        used = keys.select(F.col(fact_col).alias(key)).filter(F.col(key).isNotNull()).distinct()
        lost = materialize(used.join(dim.select(F.col(dim_col).alias("_known")), F.col(key) == F.col("_known"), "left_anti"))
        out = out.join(lost.withColumn(flag, F.lit(True)), F.col(fact_col) == F.col(key), "left").drop(key)
        flags.append(F.col(fact_col).isNull() | F.col(flag).isNotNull())
    missing = reduce(lambda a, b: a | b, flags)
    return out.filter(missing).select(*fact.columns)
