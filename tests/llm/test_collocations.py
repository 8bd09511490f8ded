"""Phrases against plain counting of all word runs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from strata.llm import collocations


def slow_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    found = []
    texts: dict[str, list[str]] = {}
    for _, text, lang in rows:
        texts.setdefault("und" if lang is None else lang, []).append(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for lang, own in texts.items():
        counts: Counter = Counter()
        for text in own:
            for piece in re.split(r"[.,;:!?\n-\r]", text):
                words = re.findall(r"[^ \t]+", piece)
                counts.update(tuple(words[i : i + d]) for d in (1, 2, 3) for i in range(len(words) - d + 1))
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + 2] for p, b in candidates.items() if len(p) == 3 for i in (0, 1) if 100 * b >= 50 * counts[p[i : i + 2]]}
        listed = []
        for p, a in candidates.items():
            if p not in inner:
                cuts = [(10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                listed.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        found += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(listed)[:top])]
    return sorted(found)


@pytest.mark.parametrize("budget,slice_bytes,held", [(1_000_000, 4_000_000, 4_000_000), (20, 3_000, 500)])
def test_same_as_plain_counts(spark, monkeypatch, budget, slice_bytes, held):
    for name, value in (("BUDGET", budget), ("SLICE", slice_bytes), ("HELD", held)):
        monkeypatch.setattr(collocations, name, value)
    draw = random.Random(2)
    words = ["an", "The", "the", "É", "é", "x\x01", "ver-an", "漢字", "ing", "ed", "\x00", "st", "[a]", "le"]
    ends = [" ", " ", " ", " ", "  ", "\t", " \t", ". ", ", ", "\n", "!", "\r\n"]
    rows = [
        (i, "".join(draw.choices(words, range(len(words), 0, -1))[0] + draw.choice(ends) for _ in range(draw.randint(0, 300))), draw.choice(["en", "fr", "und", None]))
        for i in range(60)
    ]
    rows += [(100, None, "en"), (101, "", "de"), (102, "the an " * 3000, "en"), rows[3], rows[3], (None, "a b c " * 9 + "a b c", "es")]
    rows += [(103, " ..\n ", "it"), (104, "one two, " * 12 + "one", "nl")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumnRenamed("doc_id", "n")
    found = sorted(tuple(r) for r in collocations.collocations(table, 10, 50).collect())
    assert found == slow_collocations(rows, 10, 50)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
