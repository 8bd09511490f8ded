"""Near-duplicate texts by SimHash fingerprints and a table of pivot distances."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.components import connected_components
from strata.operators.materialize import materialize

#: Reference fingerprints: XXH64 of 0 to 15 as text, so that they are spread evenly and never change.
PIVOTS = [xxhash.xxh64_intdigest(str(i)) for i in range(16)]


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``words`` words of the text, ASCII letters in lower case."""
    split = text.lower().split()
    joined = b" ".join(split)
    ends = list(accumulate(len(w) + 1 for w in split))
    runs = map(slice, [0, *ends], (e - 1 for e in ends[words - 1 :] or ends[-1:]))
    return list(map(xxhash.xxh64_intdigest, map(joined.__getitem__, runs), repeat(42)))


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """For each list, the 64 bits that are set in more than half of its hashes (none: zero)."""
    counts = np.array([len(h) for h in hashes], np.int64)
    result = np.zeros(len(hashes), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        flat = np.fromiter((x for h in hashes for x in h), np.uint64, int(counts.sum()))
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1)
        starts = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        result[filled] = np.packbits(votes * 2 > counts[filled, None], axis=1).view(np.uint64).ravel()
    return result


def fingerprints(documents: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (bigint) of each row's whole text; a null text counts as empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            signed = majority_bits([shingle_hashes(t or b"", words) for t in texts])
            yield pa.record_batch([part.column("id"), pa.array(signed.view(np.int64))], ["id", "fingerprint"])

    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(sign, "id bigint, fingerprint bigint")


def _distances(fingerprint: Column, pivots: list[int]) -> Column:
    """The Hamming distances to eight pivots, one in each byte of a bigint."""
    signed = [p - (1 << 64) if p >> 63 else p for p in pivots]
    parts = [F.shiftleft(F.bit_count(fingerprint.bitwiseXOR(F.lit(p))).cast("bigint"), 8 * i) for i, p in enumerate(signed)]
    return reduce(Column.bitwiseOR, parts)


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of the distinct fingerprints that differ in at most ``max_bits`` bits.

    The 64 bits are cut into ``max_bits`` + 2 bands. Fingerprints that close agree on at
    least two whole bands, so rows meet by the values of each two bands, and no pair is
    missed. Of rows that meet, those whose distances to some pivot differ by more than
    ``max_bits`` can't be close (triangle inequality) and are discarded by the table of
    pivot distances; the exact distance decides on the others.
    """
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    bands = [((1 << end) - (1 << start)) for start, end in zip(edges, edges[1:])]
    masks = [(x | y) - (1 << 64) if (x | y) >> 63 else x | y for x, y in combinations(bands, 2)]
    met = distinct.select(
        "fingerprint",
        _distances(F.col("fingerprint"), PIVOTS[:8]).alias("near"),
        _distances(F.col("fingerprint"), PIVOTS[8:]).alias("far"),
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("bands", "value"),
    )
    x, y = met.alias("x"), met.alias("y")
    apart = [
        F.abs(F.shiftrightunsigned(f"x.{c}", 8 * i).bitwiseAND(F.lit(255)) - F.shiftrightunsigned(f"y.{c}", 8 * i).bitwiseAND(F.lit(255)))
        for c in ("near", "far")
        for i in range(8)
    ]
    close = (
        (F.col("x.bands") == F.col("y.bands"))
        & (F.col("x.value") == F.col("y.value"))
        & (F.col("x.fingerprint") < F.col("y.fingerprint"))
        & (F.greatest(*apart) <= max_bits)
        & (F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits)
    )
    return x.join(y, close).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))


def simhash_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` (the least id of the group) of each row.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits; a group is
    all that links connect. Copies share a fingerprint and so are one node of the graph.
    Texts without words have fingerprint zero and are linked like any other. Rows with a
    null id take part, but don't name a group unless it has no other ids; repeated rows
    each give a row.
    """
    signed = materialize(fingerprints(documents, id_column, text_column, words))
    least = signed.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected_components(fingerprint_links(least.select("fingerprint"), max_bits))
    roots = materialize(
        least.join(groups, least.fingerprint == groups.id, "left").select(
            "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
        )
    )
    # Written, so that a very large group can be split in the join.
    named = roots.join(materialize(roots.groupBy("root").agg(F.min("least").alias("component"))), "root")
    return signed.join(named.select("fingerprint", "component"), "fingerprint").select("id", "fingerprint", "component")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint as 16 hexadecimal digits and the least ``doc_id`` of its group."""
    return simhash_groups(documents).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents whose id names their group of near duplicates, with all their columns.

    Rows that repeat such an id all stay; rows with a null id stay if no other id is in their group.
    """
    kept = simhash_groups(documents).filter("id <=> component").select("id").distinct()
    return documents.join(kept, documents.doc_id.eqNullSafe(kept.id), "left_semi")
