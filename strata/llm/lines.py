"""Fuzzy line deduplication: MinHash bands, exact Jaccard similarity, distributed union-find."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.batches import SLICE_BYTES, code_points, mix64, slices, windows_hash
from strata.llm.components import connected_components
from strata.operators.materialize import materialize

#: Characters in a shingle: about a word, so that a changed word costs an ordinary line few of them.
SHINGLE = 5
#: Bands of a signature and hashes in a band: a pair of similarity 0.8 meets with probability 0.996,
#: one of 0.2, as unrelated lines of one language have it, with 0.004.
BANDS, ROWS = 14, 5
#: Lines of a band value that one task compares with as many others.
BLOCK = 2_000
#: Lines of a comparison from which on an index of their shingles picks whom to compare.
INDEXED = 50
#: Lines times characters of a comparison up to which it is made together with others; bounds its table (16 MB).
TABLE = 4_000_000
#: Bits of the filter that picks the lines whose text is needed; bounds what is broadcast (8 MB).
FILTER_BITS = 26


def line_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each line, from two sums of its mixed code points and their places."""
    mixed = np.arange(1, len(codes) + 1, dtype=np.uint64)
    mixed -= np.repeat(starts.astype(np.uint64), np.diff(np.append(starts, len(codes))))
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= codes
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    sums = np.add.reduceat(mixed, starts) - mixed[ends]  # the line feed doesn't count
    return mix64(sums ^ (ends - starts).astype(np.uint64))


def signatures(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The band values of lines of at least ``SHINGLE`` characters, one row for each line."""
    hashed = windows_hash(codes, SHINGLE)
    bounds = np.column_stack([starts, ends - SHINGLE + 1]).ravel()
    bands, scaled = np.zeros((len(starts), BANDS), np.uint64), np.empty_like(hashed)
    for i in range(BANDS * ROWS):
        np.multiply(hashed, np.uint32(2 * i * 0x2C1B3C6D + 0x297A2D39 & 0xFFFFFFFF | 1), out=scaled)
        least = np.minimum.reduceat(scaled, bounds)[::2].astype(np.uint64)
        bands[:, i // ROWS] = mix64(bands[:, i // ROWS] + least + np.uint64(i + 1))
    return bands


def _lines(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points; start, end, text and number in its text of each line that isn't empty."""
    codes, text_starts = code_points(texts)
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    text = np.searchsorted(text_starts, starts, "right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, text_starts[:-1])[text]
    return codes, starts, ends, text, number


def signed_lines(documents: DataFrame) -> DataFrame:
    """``row``, ``line`` (its number), ``hash`` and ``bands`` (null: shorter than a shingle) of each line that isn't empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, starts, ends, text, number = _lines(part.column("text").to_pylist())
            hashed = line_hashes(codes, starts, ends)
            full, some = ends > starts, ends - starts >= SHINGLE
            bands = np.zeros((len(starts), BANDS), np.uint64)
            if some.any():
                bands[some] = signatures(codes, starts[some], ends[some])
            offsets = np.concatenate([[0], np.cumsum(np.where(some[full], BANDS, 0))]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[full & some].view(np.int64).ravel()))
            rows = part.column("row").take(pa.array(text[full]))
            yield pa.record_batch(
                [rows, pa.array(number[full].astype(np.int32)), pa.array(hashed[full].view(np.int64)), listed],
                ["row", "line", "hash", "bands"],
            )

    return documents.select("row", "text").mapInArrow(sign, "row bigint, line int, hash bigint, bands array<bigint>")


def _texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``hash`` and ``text`` of the lines whose hash is in ``wanted``, and of few others.

    The tasks test hashes with a bit table of fixed size; the more lines are wanted, the
    more others pass, which the caller's join removes.
    """
    words = (
        wanted.select(F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for part in slices(batches, "text"):
            codes, starts, ends, text, number = _lines(part.column("text").to_pylist())
            hashed = line_hashes(codes, starts, ends)
            bit = hashed & np.uint64((1 << FILTER_BITS) - 1)
            hit = bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) > 0
            hit &= ends - starts >= SHINGLE
            _, first = np.unique(hashed[hit], return_index=True)
            chosen = np.flatnonzero(hit)[first]
            lines = [codes[a:b].tobytes().decode("utf-32-le", "surrogatepass") for a, b in zip(starts[chosen], ends[chosen])]
            yield pa.record_batch([pa.array(hashed[chosen].view(np.int64)), pa.array(lines, pa.string())], ["hash", "text"])

    return documents.select("text").mapInArrow(pick, "hash bigint, text string")


def shingles(text: str) -> set[str]:
    return {text[i : i + SHINGLE] for i in range(len(text) - SHINGLE + 1)}


def overlapping(sets: list[set[str]], similarity: float) -> Callable[[int], list[int]]:
    """A function that gives the sets with a Jaccard similarity of at least ``similarity`` to the i-th, by an inverted index."""
    numbers: dict[str, int] = {}
    own = [np.array([numbers.setdefault(s, len(numbers)) for s in one], np.int64) for one in sets]
    sizes = np.array(list(map(len, own)))
    flat = np.concatenate(own)
    holders = np.split(np.repeat(np.arange(len(sets)), sizes)[np.argsort(flat, kind="stable")], np.cumsum(np.bincount(flat))[:-1])

    def near(i: int) -> list[int]:
        both = np.bincount(np.concatenate([holders[s] for s in own[i].tolist()]), minlength=len(sets))
        return np.flatnonzero(both >= similarity * (sizes[i] + sizes - both)).tolist()

    return near


def similar_in_group(left: list[set[str]], right: list[set[str]] | None, similarity: float) -> list[tuple[int, int]]:
    """Links that connect what pairs of at least ``similarity`` connect: within ``left``, or between the lists.

    The search goes on from each line found to those not yet reached, so lines that are
    alike are compared once rather than all with each other.
    """
    sets = left + (right or [])
    near = overlapping(sets, similarity) if len(sets) > INDEXED else None
    waiting, found = set(range(len(sets))), []
    while waiting:
        reached = [waiting.pop()]
        while reached and waiting:
            i = reached.pop()
            one, hits = sets[i], []
            for j in waiting.intersection(near(i)) if near else waiting:
                if right is not None and (i < len(left)) == (j < len(left)):
                    continue
                other = sets[j]
                least, most = sorted((len(one), len(other)))
                if least >= similarity * most:
                    both = len(one & other)
                    if both >= similarity * (least + most - both):
                        hits.append(j)
            waiting.difference_update(hits)
            reached += hits
            found += [(i, j) for j in hits]
    return found


def similar_in_groups(groups: list[list[str]], similarity: float) -> list[list[tuple[int, int]]]:
    """For each of up to 4096 groups of up to 64 lines what ``similar_in_group`` gives for it.

    The shingles of all groups are sorted at once, by group, shingle (46 bits of a hash) and
    line. So each group gets a table of lines and shingles, whose product with itself says how
    many each two lines share.
    """
    sizes = np.array(list(map(len, groups)))
    codes, starts = code_points(list(chain.from_iterable(groups)))
    keys, times = codes.astype(np.uint64), np.uint64(0x9E3779B97F4A7C15)
    for i in range(1, SHINGLE):
        keys[:-i] *= times
        keys[:-i] += codes[i:]
    keys *= times
    keys >>= np.uint64(18)
    keys <<= np.uint64(6)
    places = np.repeat(np.arange(len(groups)) << 52, sizes) | np.concatenate([np.arange(n) for n in sizes])
    keys |= np.repeat(places.astype(np.uint64), np.diff(starts))
    keys[(starts[1:, None] - np.arange(1, SHINGLE + 1)).ravel()] = 2**64 - 1  # no whole shingle begins here
    keys.sort()
    keys = keys[: len(keys) - SHINGLE * len(places)]
    line = (keys & np.uint64(63)).astype(np.int64)
    keys >>= np.uint64(6)
    new = np.append(True, keys[1:] != keys[:-1])
    shingle = np.cumsum(new)
    bounds = np.searchsorted(keys, np.arange(len(groups) + 1, dtype=np.uint64) << np.uint64(46))
    # Of two lines, the second follows the first once for each shingle that they share.
    shared = np.add.reduceat(np.append(False, line[1:] > line[:-1]) & ~new, bounds[:-1], dtype=np.int64)
    pair = shared >= similarity * (shingle[bounds[1:] - 1] - shingle[bounds[:-1]] + 1)
    found: list[list[tuple[int, int]]] = []
    for n, start, end, two in zip(sizes.tolist(), bounds.tolist(), bounds[1:].tolist(), pair.tolist()):
        if n == 2:
            found.append([(0, 1)] if two else [])
            continue
        holds = np.zeros((n, shingle[end - 1] - shingle[start] + 1), np.float32)
        holds[line[start:end], shingle[start:end] - shingle[start]] = 1
        both = (holds @ holds.T).astype(np.int64)
        own = both.diagonal()
        alike = both >= similarity * (own[:, None] + own - both)
        links, waiting = [], set(range(n))
        while waiting:
            reached = [waiting.pop()]
            while reached and waiting:
                i = reached.pop()
                hits = waiting.intersection(np.flatnonzero(alike[i]).tolist())
                waiting -= hits
                reached += hits
                links += [(i, j) for j in hits]
        found.append(links)
    return found


def line_links(documents: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Links between the hashes of distinct lines, which connect what pairs with a Jaccard similarity of at least ``similarity`` connect."""
    distinct = lines.filter("size(bands) > 0").select("hash", "bands").dropDuplicates(["hash"])
    met = Window.partitionBy("value")
    members = (
        distinct.select("hash", F.explode("bands").alias("value"))
        .withColumns({"n": F.count("*").over(met), "all": F.bit_xor(F.xxhash64("hash")).over(met)})
        .filter("n > 1")
    )
    members = materialize(members)
    # Lines that meet in several bands are compared in one of them.
    chosen = members.groupBy("n", "all").agg(F.min("value").alias("value"))
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = (
        members.join(chosen.select("value"), "value", "left_semi")
        .withColumn("blocks", blocks)
        .withColumn("block", F.expr("pmod(hash(hash), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(
            "hash", "block", F.xxhash64("value", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
            (F.col("block") <= F.col("other")).alias("first"), (F.col("block") == F.col("other")).alias("same"),
        )
    )
    texts = _texts_of(documents, members.select("hash")).dropDuplicates(["hash"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("task", "hash", "text", "first", "same")
        rows = chain.from_iterable(zip(*(batch.column(c).to_pylist() for c in columns)) for batch in batches)
        small: list[tuple[tuple[int, ...], tuple[str, ...]]] = []
        a: list[int] = []
        b: list[int] = []
        held = 0

        def link(keys: Sequence[int], links: list[tuple[int, int]]) -> None:
            """Link what ``links`` connect with the least of it, so that the search for components takes fewer rounds."""
            first: dict[int, int] = {}
            least: dict[int, int] = {}
            for i, j in links:  # each line is reached before it reaches others
                start = first[j] = first.setdefault(i, i)
                least[start] = min(least.get(start, keys[start]), keys[j])
            a.extend(keys[i] for i in first)
            b.extend(least[start] for start in first.values())

        def found() -> pa.RecordBatch:
            if small:
                for (keys, _), links in zip(small, similar_in_groups([own for _, own in small], similarity)):
                    link(keys, links)
            batch = pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            for done in (small, a, b):
                done.clear()
            return batch

        for _, members in groupby(rows, itemgetter(0)):
            _, keys, own, first, (same, *_) = zip(*members)
            size = sum(map(len, own))
            if same and len(keys) <= INDEXED and len(keys) * size <= TABLE:
                small.append((keys, own))
                held += size
            else:
                order = range(len(keys)) if same else sorted(range(len(keys)), key=lambda i: not first[i])
                cut = len(keys) if same else sum(first)
                ordered = [shingles(own[i]) for i in order]
                links = similar_in_group(ordered[:cut], None if same else ordered[cut:], similarity)
                link([keys[i] for i in order], links)
            if held > SLICE_BYTES or len(small) == 4096 or len(a) > 10_000:
                yield found()
                held = 0
        yield found()

    sets = dealt.join(texts, "hash").repartition("task").sortWithinPartitions("task")
    return sets.mapInArrow(compare, "a bigint, b bigint")


def dedup_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8
) -> DataFrame:
    """The documents with each line kept once among all lines like it, and ``removed_lines``, their number.

    Lines are alike if the Jaccard similarity of their sets of 5-character shingles is at
    least ``similarity``, or if they are equal; what such pairs connect is one component.
    Of each component the line of the lowest id stays (ties: by a hash of the row, then the
    line's number). All other columns stay as they are, also ones named like those used here.

    Empty lines stay, lines shorter than a shingle go only if they repeat exactly. A null
    text stays null. A text may become empty. Rows equal in id and text share their fate,
    so what the first of them keeps, all keep.
    """
    row = F.xxhash64(id_column, text_column)
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("id"), row.alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    lines = materialize(signed_lines(texts))
    ids = texts.select("row", "id")
    components = connected_components(line_links(texts, lines, similarity)).select(F.col("id").alias("hash"), "component")
    # Only lines that repeat or resemble others can go.
    repeated = lines.groupBy("hash").agg(F.count("*").alias("n")).join(components, "hash", "left")
    repeated = repeated.filter("n > 1 OR component IS NOT NULL").select("hash", F.coalesce("component", "hash").alias("component"))
    # Tables with one row for each key are written before they are joined, so that a very common line can be split.
    repeated = materialize(repeated)
    places = lines.select("row", "line", "hash").join(repeated, "hash").join(ids.distinct(), "row")
    places = materialize(places.select("row", "line", "component", F.struct("id", "row", "line").alias("place")))
    first = materialize(places.groupBy("component").agg(F.min("place").alias("first")))
    gone = (
        places.join(first, "component")
        .filter("place != first")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("line")).alias("gone"))
    )
    taken = {c.lower() for c in documents.columns}
    key, drop = (next(n + "_" * i for i in range(99) if n + "_" * i not in taken) for n in ("row_key", "gone_lines"))
    joined = documents.withColumn(key, row).join(gone.select(F.col("row").alias(key), F.col("gone").alias(drop)), key, "left")
    # The runs of lines between removed ones. The array binds the split text to a name, so that it is split once.
    gone_lines, none = F.col(drop), F.array(F.lit(-1))
    runs = F.transform(
        F.array(F.split(F.col(text_column), "\n", -1)),
        lambda own: F.flatten(
            F.zip_with(F.concat(none, gone_lines), F.concat(gone_lines, F.array(F.size(own))), lambda a, b: F.slice(own, a + 2, b - a - 1))
        ),
    )
    kept = F.array_join(F.get(runs, F.lit(0)), "\n")
    others = [F.col(c) for c in documents.columns if c not in (text_column, "removed_lines")]
    text = F.when(F.col(drop).isNull(), F.col(text_column)).otherwise(kept).alias(text_column)
    result = joined.select(*others, text, F.coalesce(F.size(drop), F.lit(0)).alias("removed_lines"))
    return result.select(*[c for c in documents.columns if c != "removed_lines"], "removed_lines")
