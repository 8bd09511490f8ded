"""Conversations repaired at the least cost, by min-plus matrices of a grammar shared by all of them.

Every turn becomes a symbol of its role and fault. A symbol's matrix says, for each pair of states
of the role pattern, what it costs at least to get from one to the other over that turn. The matrix
of a longer run is the min-plus product of its parts' matrices, so runs that many conversations
share are multiplied once: frequent pairs of symbols become rules of a grammar (Re-Pair).
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, product
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

#: What counts as white space.
SPACE = " \t\n\v\f\r"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: States of the pattern (s?(ua)+)?: at the start, after s, after u, after a.
STATES = range(4)
#: The state that a new or changed turn leads to, the role it has then, and where a kept turn may lead.
NEXT, ROLE = (2, 2, 3, 2), {2: "user", 3: "assistant"}
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
#: Turns that complete the pattern from each state.
TAIL = ("", "II", "I", "")
IMPOSSIBLE = 1 << 60
#: Turns of a conversation handled as one run are those within 2^BLOCK_BITS places.
BLOCK_BITS = 12
#: Rounds in which rules are added, and rules added in each: bounds what is broadcast.
ROUNDS, RULES = 6, 16


class Run(NamedTuple):
    """The matrix of a run of turns, entries in rows: from state ``i`` to ``j`` at ``4 * i + j``.

    ``rank`` orders the edits of one row's entries as texts. They name as many turns each and end
    with a turn, so none begins another, and longer runs keep their order. ``via`` is the state
    between the two ``parts``; a single symbol has its edits as ``parts``.
    """

    cost: tuple[int, ...]
    rank: tuple[int, ...]
    via: tuple[int, ...] | None
    parts: tuple


def single(symbol: str) -> Run:
    """The run of one turn: ``x`` must go, else its role's initial, as a capital if the text is truncated."""
    best = {(i, j): (IMPOSSIBLE, "") for i, j in product(STATES, STATES)}
    extra = TRUNCATED if symbol.isupper() else 0
    for start, inserted in product(STATES, range(3)):
        state = start
        for _ in range(inserted):
            state = NEXT[state]
        ways = [(state, DELETE, "D")]
        if symbol != "x":
            ways += [(NEXT[state], REROLE + extra, "R")]
            ways += [(KEPT[symbol.lower()][state], extra, "K")] if state in KEPT[symbol.lower()] else []
        for end, cost, edit in ways:
            best[start, end] = min(best[start, end], (cost + INSERT * inserted, "I" * inserted + edit))
    rank = [sorted(STATES, key=lambda j: best[i, j][1]).index(j) for i, j in best]
    return Run(tuple(c for c, _ in best.values()), tuple(rank), None, tuple(e for _, e in best.values()))


def joined(left: Run, right: Run) -> Run:
    """The run of ``left`` and then ``right``: at the least cost, among equals the first edits by text."""
    cost, rank, via = [], [], []
    for i in range(0, 16, 4):
        ways = [min((left.cost[i + k] + right.cost[4 * k + j], left.rank[i + k], k) for k in STATES) for j in STATES]
        order = sorted(STATES, key=lambda j: (ways[j][1], right.rank[4 * ways[j][2] + j]))
        cost += [min(way[0], IMPOSSIBLE) for way in ways]
        rank += [order.index(j) for j in STATES]
        via += [way[2] for way in ways]
    return Run(tuple(cost), tuple(rank), tuple(via), (left, right))


def joined_all(runs: list[Run]) -> Run:
    """One run of all, joined in pairs, so that no part lies deep."""
    while len(runs) > 1:
        runs = [joined(*runs[i : i + 2]) if i + 1 < len(runs) else runs[i] for i in range(0, len(runs), 2)]
    return runs[0]


def parts_between(run: Run, i: int, j: int) -> Iterator[tuple[Run, int, int]]:
    """The undivided runs within ``run``, each with the states before and after it, on the best way from ``i`` to ``j``."""
    if run.via is None:
        yield run, i, j
    else:
        k = run.via[4 * i + j]
        yield from parts_between(run.parts[0], i, k)
        yield from parts_between(run.parts[1], k, j)


def packed(symbols: str, rules: list[str]) -> str:
    """The symbols with every rule applied; the n-th rule's pair becomes the sign 256 + n."""
    for number, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(256 + number))
    return symbols


def learned_rules(shapes: DataFrame) -> list[str]:
    """Pairs of symbols that are frequent in all ``shapes`` (``symbols``, ``n``), most frequent first in each round."""
    rules: list[str] = []
    for _ in range(ROUNDS):

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs: Counter[str] = Counter()
                for symbols, n in zip(*(c.to_pylist() for c in batch.columns)):
                    short = packed(symbols, rules)
                    for pair, times in Counter(map("".join, zip(short, short[1:]))).items():
                        pairs[pair] += times * n
                yield pa.record_batch([pa.array(pairs.keys(), pa.string()), pa.array(pairs.values(), pa.int64())], ["pair", "n"])

        pairs = shapes.mapInArrow(count, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
        used: set[str] = set()
        for pair, _ in pairs.filter("n > 1").orderBy(F.desc("n"), "pair").limit(RULES).collect():
            if not used & set(pair):  # a pair that shares a symbol with a more frequent one is counted anew first
                used |= set(pair)
                rules.append(pair)
        if not used:
            break
    return rules


def solved(shapes: DataFrame) -> DataFrame:
    """``symbols``, ``cost``, ``rank`` and ``edits``, the entries of each shape's matrix."""
    rules = learned_rules(shapes)
    runs = {symbol: single(symbol) for symbol in "suaoSUAOx"}
    for number, (left, right) in enumerate(rules):
        runs[chr(256 + number)] = joined(runs[left], runs[right])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for symbols in batch.column("symbols").to_pylist():
                run = joined_all([runs[s] for s in packed(symbols, rules)])
                edits = [
                    "".join(part.parts[4 * a + b] for part, a, b in parts_between(run, i, j)) if run.cost[4 * i + j] < IMPOSSIBLE else None
                    for i, j in product(STATES, STATES)
                ]
                found.append({"symbols": symbols, "cost": run.cost, "rank": run.rank, "edits": edits})
            yield pa.RecordBatch.from_pylist(found, schema)

    numbers = pa.list_(pa.int64())
    schema = pa.schema({"symbols": pa.string(), "cost": numbers, "rank": numbers, "edits": pa.list_(pa.string())})
    return shapes.mapInArrow(solve, "symbols string, cost array<bigint>, rank array<bigint>, edits array<string>")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    return groupby(rows, itemgetter(0))


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation's rows one after the other in one task, which reads them without holding them."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states between which each block of a conversation is edited, and the turns added at its end."""
    found = []
    for _, blocks in _by_conversation(batches):
        run = joined_all([Run(tuple(cost), tuple(rank), None, (first,)) for _, first, cost, rank in blocks])
        end = min(STATES, key=lambda j: (run.cost[j] + INSERT * len(TAIL[j]), run.rank[j]))
        found += [{"first": part.parts[0], "before": i, "after": j, "tail": ""} for part, i, j in parts_between(run, 0, end)]
        found[-1]["tail"] = TAIL[end]
        if len(found) > 10_000:
            yield pa.RecordBatch.from_pylist(found)
            found = []
    if found:
        yield pa.RecordBatch.from_pylist(found)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit: the ``place`` of its turn (of the next or last one, if it inserts), and the role it gives."""
    schema = pa.schema({"place": pa.int64(), "number": pa.int32(), "edit": pa.string(), "new_role": pa.string()})
    for batch in batches:
        found = []
        for first, symbols, state, edits in zip(*(column.to_pylist() for column in batch.columns)):
            turn = 0
            for number, edit in enumerate(edits):
                role = None
                if edit in "IR":
                    state = NEXT[state]
                    role = ROLE[state]
                elif edit == "K":
                    state = KEPT[symbols[turn].lower()][state]
                found.append((first + min(turn, len(symbols) - 1), number, edit, role))
                turn += edit != "I"
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)


def marked_turns(conversations: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the order of all, and ``fault``: blank, duplicate, truncated or null."""
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("copy", F.monotonically_increasing_id())  # lets equal rows go to several tasks
    order = ["conv_id", "turn", "role", "text", "copy"]
    placed = materialize(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy").withColumn("place", F.monotonically_increasing_id())
    )
    end = F.rtrim("text", F.lit(SPACE))
    placed = placed.withColumns({"end": F.substring(end, -1, 1), "said": F.xxhash64("role", "text")})
    first = placed.filter("end != ''").groupBy(F.col("conv_id").alias("conv"), F.col("said").alias("same")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    found = placed.join(first.filter("n > 1"), F.expr("conv_id <=> conv AND said = same AND end != ''"), "left")
    fault = F.expr("CASE WHEN end = '' THEN 'blank' WHEN place > first THEN 'duplicate' WHEN end NOT IN ('.', '!', '?') THEN 'truncated' END")
    return found.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn with the edit that it gets in the cheapest repair of its conversation.

    A repaired conversation has an optional system turn and then pairs of a user's and an
    assistant's turn, or no turn at all; only the first letter of a role counts. ``edit`` is
    ``K`` (kept), ``R`` (the role changed, costs 1), ``D`` (deleted, 2) or ``I`` (an empty turn
    inserted, 5). Blank turns and those that repeat an earlier role and text must go; a turn
    whose text doesn't end with ``.``, ``!`` or ``?`` costs 5 if it stays. Among repairs of equal cost
    the one whose edits come first as a text is taken.

    Returns ``conv_id``, ``place`` and ``number`` (which order the rows), ``edit``, ``new_role``, and
    the turn's own ``turn``, ``role``, ``text`` and ``fault`` (null where a turn is inserted).
    Null texts and roles count as empty, so the former are blank. Turns are ordered by number, nulls first,
    then role and text, and repeated rows stay next to each other. Null ids form one conversation.
    """
    turns = materialize(marked_turns(conversations))
    role = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    listed = F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol"))))
    blocks = materialize(
        turns.groupBy("conv_id", F.shiftright("place", BLOCK_BITS)).agg(F.min("place").alias("first"), listed.alias("listed"))
        .select("conv_id", "first", F.array_join("listed.symbol", "").alias("symbols"))
    )
    shapes = materialize(solved(materialize(blocks.groupBy("symbols").agg(F.count("*").alias("n")))))
    ways = _in_order(blocks.join(shapes, "symbols").select("conv_id", "first", "cost", "rank"), "first")
    states = ways.mapInArrow(_states, "first bigint, before bigint, after bigint, tail string")
    edits = F.concat(F.get("edits", (F.col("before") * 4 + F.col("after")).cast("int")), "tail")
    chosen = blocks.join(states, "first").join(shapes, "symbols").select("first", "symbols", "before", edits.alias("edits"))
    done = chosen.mapInArrow(_edits, "place bigint, number int, edit string, new_role string")
    own = [F.when(F.col("edit") != "I", F.col(c)).alias(c) for c in ("turn", "role", "text", "fault")]
    return done.join(turns, "place").select("conv_id", "place", "number", "edit", "new_role", *own)


def repair_report(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair did, from ``repaired_conversations``.

    ``gaps`` counts the turn numbers missing between the lowest and the highest, ``illegal`` the
    neighbours whose roles can't follow each other, ``audit`` has all edits, and ``repaired_sha256``
    the digest of the repaired turns as lines ``role:text``.
    """
    faults = ("blank", "duplicate", "truncated")
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _by_conversation(batches):
            digest, audit, before, turns = hashlib.sha256(), [], None, [None, None, 0]
            counts = dict.fromkeys(("gaps", *faults, "illegal", "cost"), 0)
            written = False
            for _, edit, new_role, turn, role, text, fault in rows:
                audit.append(edit)
                counts["cost"] += price[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                if edit != "D":
                    digest.update(f"{chr(10) * written}{new_role or role}:{text or ''}".encode())
                    written = True
                if edit != "I":
                    counts["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
                    before = role[:1]
                    if fault:
                        counts[fault] += 1
                    if turn is not None and turn != turns[1]:
                        turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
            if turns[2]:
                counts["gaps"] = turns[1] - turns[0] + 1 - turns[2]
            row = {"conv_id": conv_id, **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist([row], schema)

    numbers = ["conv_id", "gaps", *faults, "illegal", "cost"]
    schema = pa.schema([(c, pa.int64()) for c in numbers] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
    ordered = _in_order(repaired, "place", "number").select("conv_id", "edit", "new_role", "turn", "role", "text", "fault")
    return ordered.mapInArrow(report, ", ".join(f"{c} bigint" for c in numbers) + ", audit string, repaired_sha256 string")
