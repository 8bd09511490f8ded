"""Line deduplication against all pairs of lines."""

from __future__ import annotations

import random

import pytest

from strata.llm import lines
from tests.llm.conftest import prose


def slow_dedup(rows: list[tuple]) -> dict:
    every = [(i, n, x) for i, t in rows for n, x in enumerate((t or "").split("\n")) if x]
    texts = sorted({x for _, _, x in every})
    sets, group = [lines.shingles(x) for x in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if a and b and len(a & b) >= 0.8 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    of = dict(zip(texts, group))
    first: dict[int, tuple] = {}
    for i, n, x in sorted(every):
        first.setdefault(of[x], (i, n))
    return {i: "\n".join(x for n, x in enumerate(t.split("\n")) if not x or first[of[x]] == (i, n)) for i, t in rows if t is not None}


@pytest.mark.parametrize("block", [2000, 3])
def test_same_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lines, "BLOCK", block)
    shared = [prose(1000 + i, 18) for i in range(6)]
    rows = [(i, "\n".join([prose(i, 12), shared[i % 6], "", "end", prose(i % 25, 12)])) for i in range(40)]
    # variants that differ from the first in more and more words, and so form chains
    words = prose(7, 60).split()
    rows += [(100 + i, " ".join(f"changed{j}" if j < i else w for j, w in enumerate(words))) for i in range(12)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "é"), (204, "é\né"), (205, "x" * 60_000)]
    table = spark.createDataFrame([(t, i, "kept", 5) for i, t in rows], "text string, doc_id bigint, hash string, row int")
    result = lines.dedup_lines(table)
    assert result.columns == [*table.columns, "removed_lines"]
    found = {r.doc_id: r.text for r in result.collect()}
    assert found.pop(200) is None
    assert found == slow_dedup(rows)


def test_lines_that_differ_in_a_short_word_are_alike(spark):
    # made-up lines of ordinary length
    line = "The ferry to the northern islands leaves the old harbour at seven and returns before the night."
    other = "A ferry crew from the northern towns met at the old harbour and talked about the weather."
    rows = [(1, line), (2, line.replace("seven", "nine")), (3, line.replace("old", "new")), (4, other)]
    found = lines.dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: line, 2: "", 3: "", 4: other}


def test_odd_rows(documents):
    result = lines.dedup_lines(documents).collect()
    assert len(result) == documents.count()
    assert lines.dedup_lines(documents.limit(0)).count() == 0


@pytest.mark.parametrize("cut", [None, 60])
def test_an_index_of_shingles_changes_no_link(monkeypatch, cut):
    draw = random.Random(5)
    base = prose(7, 30)
    texts = [base[draw.randint(0, 25) : len(base) - draw.randint(0, 25)] for _ in range(100)] + [prose(i, 12) for i in range(50)]
    sets = [lines.shingles(t) for t in texts]

    def parts() -> set[frozenset[int]]:
        part = {i: {i} for i in range(len(sets))}
        for i, j in lines.similar_in_group(sets[:cut], None if cut is None else sets[cut:], 0.8):
            both = part[i] | part[j]
            part.update(dict.fromkeys(both, both))
        return set(map(frozenset, part.values()))

    indexed = parts()
    monkeypatch.setattr(lines, "INDEXED", len(sets))
    assert indexed == parts()
    assert 1 < len(indexed) < len(sets)


def test_many_repeated_lines_in_one_text(spark):
    text = "\n".join(["the same line", "another line %d", "", "x"] * 30_000)
    table = spark.createDataFrame([(1, text), (2, "kept\nthe same line\nlast")], "doc_id bigint, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in lines.dedup_lines(table).collect()}
    assert found[2] == ("kept\nlast", 1)
    assert found[1][0].startswith("the same line\nanother line %d\n\nx\n\n\n") and found[1][1] == 3 * 29_999


def test_groups_compared_at_once_have_the_links_of_each_alone():
    draw = random.Random(3)
    groups = []
    for i in range(60):
        base = prose(i, 40)
        groups.append([base[draw.randint(0, 40) : len(base) - draw.randint(0, 40)] for _ in range(draw.choice([2, 2, 3, 9, 30]))])
    groups += [["aaaaaaaa", "aaaaa"], ["abcde", "fghij"], ["é" * 5, "é" * 9, "\U0001f600" * 6], ["abcdefghi", "abcdefgh"]]

    def parts(size: int, links: list[tuple[int, int]]) -> set[frozenset[int]]:
        part = {i: {i} for i in range(size)}
        for i, j in links:
            both = part[i] | part[j]
            part.update(dict.fromkeys(both, both))
        return set(map(frozenset, part.values()))

    together = lines.similar_in_groups(groups, 0.8)
    alone = [lines.similar_in_group(list(map(lines.shingles, g)), None, 0.8) for g in groups]
    assert [parts(len(g), t) for g, t in zip(groups, together)] == [parts(len(g), a) for g, a in zip(groups, alone)]
    assert 0 < sum(map(len, alone)) < sum(len(g) - 1 for g in groups)
