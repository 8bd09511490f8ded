"""A filter of fixed size for 64-bit hashes, which passes all that were put in and few others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of 2^``bits`` bits, one set for each hash in the only column of ``hashes``.

    Its size, and so what the driver and each task hold, doesn't grow with the hashes; the
    more there are, the more others pass.
    """
    column = hashes.columns[0]
    words = (
        hashes.select(F.col(column).bitwiseAND(F.lit((1 << bits) - 1)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table.view(np.uint64)


def passes(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether each hash passes the filter."""
    bit = hashed & np.uint64(len(table) * 64 - 1)
    return table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) > 0
