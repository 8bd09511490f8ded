"""Repairs of conversations against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from strata.llm import repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"


def slow_repair(rows: list[tuple]) -> tuple:
    """Counts, cost, edits and digest of one conversation's ordered (turn, role, text)."""
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    # state: the roles so far reduced to the last one; best edits by (cost, text) with up to two inserts between turns
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def inserted(options):
        found = dict(options)
        for _ in range(2):
            for state, (cost, edits, turns) in list(found.items()):
                new = (cost + 5, edits + "I", [*turns, ("user" if follow[state] == "u" else "assistant", "")])
                found[follow[state]] = min(found.get(follow[state], new), new)
        return found

    options = {"": (0, "", [])}
    for (_, role, text), fault in zip(rows, faults):
        found: dict = {}
        for state, (cost, edits, turns) in inserted(options).items():
            ways = [(state, (cost + 2, edits + "D", turns))]
            if fault not in ("blank", "duplicate"):
                extra = cost + 5 * (fault == "truncated")
                ways.append((follow[state], (extra + 1, edits + "R", [*turns, ("user" if follow[state] == "u" else "assistant", text)])))
                if role[:1] == follow[state] or role[:1] == "s" and state == "":
                    ways.append((role[:1], (extra, edits + "K", [*turns, (role, text)])))
            for end, way in ways:
                found[end] = min(found.get(end, way), way)
        options = found
    cost, edits, turns = min(v for k, v in inserted(options).items() if k in ("", "a"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


@pytest.mark.parametrize("block_bits", [12, 2])
def test_same_as_search_over_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(repair, "BLOCK_BITS", block_bits)
    draw = random.Random(8)
    texts = ["Yes.", "No!", "Why?\n", "and then", "", " \t", "Ends. ", "é", "a\nb."]
    rows = []
    for conv in range(150):
        for turn in range(draw.randint(1, 14)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", "", None, "User", "agent"])
            text = draw.choice([*texts, None, f"Turn {turn}.", f"Turn {turn}."])
            rows += [(conv, draw.choice([turn] * 9 + [turn + 1, None]), role, text, "x")] * draw.choice([1, 1, 1, 1, 2])
    rows += [(900, t, ("user", "assistant")[t % 2], f"Turn {t % 7}{'.' * (t % 5 > 0)}", "") for t in range(300)]
    rows += [(None, 3, "user", "No id.", ""), (None, None, "assistant", "Nor number.", ""), (901, 0, "user", "long " * 50_000 + ".", "")]
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(repair.repaired_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    chats: dict = {}
    for conv, turn, role, text, _ in rows:
        chats.setdefault(conv, []).append((turn, role or "", text or ""))
    expected = {c: slow_repair(sorted(t, key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))) for c, t in chats.items()}
    assert found == expected
    assert all(re.fullmatch("[KRDI]*", r[6]) for r in found.values())


def test_no_rows(spark):
    assert repair.repair_report(repair.repaired_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
