"""Helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once: bounds a task's memory and keeps its arrays in the processor's cache.
SLICE_BYTES = 200_000


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes in each (one longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each followed by a line feed, and where each text starts."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)], dtype=np.int64)
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, starts


def windows_hash(codes: np.ndarray, width: int) -> np.ndarray:
    """A 32-bit hash of every run of ``width`` values (the last ``width`` - 1 entries are unusable)."""
    hashed = np.zeros(len(codes), np.uint32)
    for i in range(min(width, len(codes))):
        hashed *= np.uint32(0x9E3779B1)
        hashed[: len(codes) - i] += codes[i:]
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x85EBCA77)
    hashed ^= hashed >> np.uint32(13)
    return hashed


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that counters become random bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of code points, which depends on nothing but them.

    It is a polynomial of the values: a difference of running sums, shifted to the span's start.
    """
    base = 0x9E3779B97F4A7C15
    sums = codes * np.cumprod(np.full(len(codes), np.uint64(base)))
    np.cumsum(sums, out=sums)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    spans = np.where(ends > 0, sums[ends - 1], np.uint64(0)) - before
    del sums
    return mix64(spans * np.cumprod(np.full(len(codes), np.uint64(pow(base, -1, 2**64))))[starts])
