"""Rows laid out so that a filter on any one of several columns skips most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of each column's place in the key: 16 ranges of about as many rows.
BITS = 4


def interleaved(places: list[Column]) -> Column:
    """One number from several of ``BITS`` bits, whose bits take turns, the highest of each first."""
    key = F.lit(0)
    for bit in range(BITS):
        for i, place in enumerate(places):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(place, bit).bitwiseAND(1), bit * len(places) + len(places) - 1 - i))
    return key


def _number(rows: DataFrame, column: str) -> Column:
    return F.unix_date(column) if dict(rows.dtypes)[column] == "date" else F.col(column)


def range_cuts(rows: DataFrame, columns: list[str]) -> dict[str, list[int]]:
    """For each column the numbers that cut its values into ranges of about as many rows (dates: days since 1970)."""
    shares = F.array(*[F.lit(i / 2**BITS) for i in range(1, 2**BITS)])
    cuts = rows.agg(*[F.percentile_approx(_number(rows, c), shares).alias(c) for c in columns]).first()
    return {c: sorted(set(cuts[c] or [])) for c in columns}


def clustered(rows: DataFrame, columns: list[str], files: int, cuts: dict[str, list[int]] | None = None) -> DataFrame:
    """The same rows in ``files`` parts, each of which holds a narrow range of most ``columns`` at once.

    Each column's values are cut into ranges, at ``cuts`` or else into some of about as many
    rows, for which ``rows`` are read once more. The numbers of a row's
    ranges, bits interleaved, are its place on a curve through all of them, of which each part
    takes a piece. NULLs, which no range holds, are dealt over all of them.
    """
    cuts = cuts or range_cuts(rows, columns)
    anywhere = F.xxhash64(*rows.columns)
    places = []
    for i, c in enumerate(columns):
        place = sum((_number(rows, c) > cut).cast("int") for cut in cuts[c]) if cuts[c] else F.lit(0)
        places.append(F.coalesce(place, F.pmod(F.shiftright(anywhere, BITS * i), F.lit(2**BITS)).cast("int")))
    return rows.repartitionByRange(files, interleaved(places), anywhere)
