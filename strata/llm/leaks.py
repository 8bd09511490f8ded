"""Benchmark items that occur in texts, exactly or with a few edits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Characters of items that are looked for in one pass; bounds what is broadcast.
BLOCK_CHARS = 4_000_000
#: Shorter items, for which no edit is allowed, must stand between word boundaries.
LEAST_CHARS = 20


def plain(text: str) -> str:
    """The text in lower case with single spaces between words."""
    return " ".join(text.lower().split())


def cut(item: str, edits: int) -> list[tuple[int, str]]:
    """The item in ``edits`` + 1 pieces with their places: ``edits`` edits leave one of them whole."""
    edges = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(edges, edges[1:])]


class Pattern:
    """Myers' bit-parallel search: a column of the edit-distance table in two integers."""

    def __init__(self, item: str):
        self.length = len(item)
        self.places: dict[str, int] = {}
        for i, c in enumerate(item):
            self.places[c] = self.places.get(c, 0) | 1 << i

    def best(self, text: str, most: int) -> tuple[int, int] | None:
        """The least distance to a passage of ``text``, if at most ``most``, and where the first such ends."""
        full, top = (1 << self.length) - 1, 1 << self.length - 1
        up, down, distance, found = full, 0, self.length, None
        for end, c in enumerate(text, 1):
            equal = self.places.get(c, 0)
            diagonal = (((equal & up) + up) ^ up) | equal | down
            grown, shrunk = down | ~(diagonal | up) & full, up & diagonal
            distance += bool(grown & top) - bool(shrunk & top)
            grown, shrunk = grown << 1 & full, shrunk << 1 & full
            up, down = shrunk | ~(diagonal | grown) & full, grown & diagonal
            if distance <= most:
                found, most = (distance, end), distance - 1
        return found


def _search(items: list[tuple[int, str]], error_rate: float):
    """A function that gives (item id, distance) of each item in a plain text."""
    import ahocorasick

    pieces, places = ahocorasick.Automaton(), {}
    known = [(i, item, int(len(item) * error_rate), Pattern(item)) for i, item in items]
    for number, (_, item, edits, _) in enumerate(known):
        for at, piece in cut(item, edits):
            places.setdefault(piece, []).append((number, at))
    for piece, where in places.items():
        pieces.add_word(piece, (len(piece), where))
    pieces.make_automaton()

    def search(text: str) -> list[tuple[int, int]]:
        spans: dict[int, list[list[int]]] = {}
        words: set[int] = set()
        for last, (length, where) in pieces.iter(text):
            for number, at in where:
                _, item, edits, _ = known[number]
                if len(item) < LEAST_CHARS:
                    around = text[max(0, last - length) : last - length + 1], text[last + 1 : last + 2]
                    if not any(map(str.isalnum, around)):
                        words.add(number)
                    continue
                start = last + 1 - length - at - edits
                end = start + len(item) + 2 * edits
                own = spans.setdefault(number, [])
                if own and start <= own[-1][1]:
                    own[-1][0], own[-1][1] = min(start, own[-1][0]), max(end, own[-1][1])
                else:
                    own.append([start, end])
        found = [(known[number][0], 0) for number in words]
        for number, own in spans.items():
            item_id, item, edits, pattern = known[number]
            best = [hit for start, end in own if (hit := pattern.best(text[max(0, start) : end], edits))]
            if best:
                found.append((item_id, min(best)[0]))
        return found

    return search


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    error_rate: float = ERROR_RATE,
) -> DataFrame:
    """``id``, ``item_id`` and ``distance`` of each benchmark item that a text holds.

    An item counts as held if some passage is within ``error_rate`` edits for each of its
    characters, both in lower case and with single spaces. It is cut in one more piece than
    edits are allowed, so that one of them occurs unchanged; exact hits of pieces tell where
    to measure the distance. The benchmark is a stated set of queries: it is searched in
    blocks of bounded size, each of which passes over the texts once.

    Items without text are in no text; those of fewer than 20 characters must occur exactly and
    as whole words. Null texts hold nothing. Repeated items and rows each count.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").filter("length(text) > 0")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    found = None
    for block in range(blocks):
        own = items.filter(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).collect()
        queries = [(r.item_id, p) for r in own if (p := plain(r.text))]
        shared = documents.sparkSession.sparkContext.broadcast(queries)

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = _search(shared.value, error_rate) if shared.value else lambda _: []
            for part in slices(batches, "text"):
                rows: list[int] = []
                hits: list[tuple[int, int]] = []
                for i, text in enumerate(part.column("text").to_pylist()):
                    own = search(plain(text or ""))
                    rows += [i] * len(own)
                    hits += own
                yield pa.record_batch(
                    [
                        part.column("id").take(pa.array(rows, pa.int64())),
                        pa.array([h[0] for h in hits], pa.int64()),
                        pa.array([h[1] for h in hits], pa.int32()),
                    ],
                    ["id", "item_id", "distance"],
                )

        hits = texts.mapInArrow(look, "id bigint, item_id bigint, distance int")
        found = hits if found is None else found.union(hits)
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = benchmark_leaks(documents, benchmark).select("id").distinct()
    return documents.join(leaks, documents.doc_id.eqNullSafe(leaks.id), "left_anti")
