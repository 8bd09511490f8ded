"""Benchmark leaks, licence statements and quality selection."""

from __future__ import annotations

import random

from strata.llm import leaks, licenses, quality
from tests.llm.conftest import prose


def slow_distance(item: str, text: str) -> int:
    """The least edit distance between the item and a passage of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_leaks_have_the_least_distance(spark, documents):
    draw = random.Random(4)
    items = [(i, prose(500 + i, 25)) for i in range(12)] + [(50, "the ing ed"), (51, None), (52, " "), (50, "the ing ed")]
    rows = []
    for i in range(60):
        item = list(items[i % 12][1])
        for _ in range(i // 6):  # up to nine edits
            at = draw.randrange(len(item))
            item[at : at + draw.randint(0, 1)] = draw.choice(["", "q", "zz"])
        rows.append((1000 + i, f"{prose(i, 30)}  {''.join(item).upper()}\n{prose(i + 1, 30)}"))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.id, r.item_id): r.distance for r in leaks.benchmark_leaks(table, benchmark).collect()}
    expected = {}
    for i, text in rows:
        for k, item in items[:12]:
            least = slow_distance(leaks.plain(item), leaks.plain(text))
            if least <= int(len(leaks.plain(item)) * leaks.ERROR_RATE):
                expected[i, k] = least
    assert found == expected and 20 < len(found) < 60
    odd = leaks.benchmark_leaks(documents, benchmark).collect()
    assert {r.item_id for r in odd} == {50}
    assert leaks.drop_leaks(documents, benchmark).count() == documents.count() - 2
    assert leaks.drop_leaks(documents, benchmark.limit(0)).count() == documents.count()


def test_blocks_of_items_find_the_same(spark, monkeypatch):
    items = [(i, prose(i, 20)) for i in range(30)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    table = spark.createDataFrame([(i, "x " + t + " y") for i, t in items], "doc_id bigint, text string")
    monkeypatch.setattr(leaks, "BLOCK_CHARS", 500)
    assert {(r.id, r.item_id) for r in leaks.benchmark_leaks(table, benchmark).collect()} == {(i, i) for i in range(30)}


def test_licence_statements(spark, documents):
    notice = licenses.TEMPLATES[3][1]
    changed = notice.replace("free of charge", "without charge").replace('"Software"', "Program")
    rows = [
        (1, f"é {prose(1, 50)}\n{notice}\n{prose(2, 50)}"), (2, f"{prose(3, 40)} {changed} {prose(4, 9)}"),
        (3, "released under the mit license"), (4, "Released under the MIT"), (5, prose(5, 900)),
        (6, "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0."), (7, notice[: len(notice) // 2]), (8, None), (9, ""),
    ]
    found = licenses.license_statements(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.id, r.license) for r in found) == [(1, "MIT"), (2, "MIT"), (3, "MIT"), (6, "CC-BY-NC-4.0"), (6, "CC-BY-NC-4.0")]
    first = next(r for r in found if r.id == 1)
    assert rows[0][1][first.start : first.end] == notice[:-1]
    assert licenses.license_statements(documents).count() == 0


def test_good_documents_are_told_from_junk(spark, documents):
    good = [(i, prose(i, 80), 1) for i in range(600)]
    junk = [(1000 + i, prose(i, 40) + " " + " ".join(w.upper() + "!!" for w in prose(i + 9, 40).split()), 0) for i in range(100)]
    table = spark.createDataFrame(good + junk, "doc_id bigint, text string, quality int")
    labels = table.filter("doc_id % 3 > 0").selectExpr("doc_id", "quality", "0 AS toxic")
    kept = [r.quality for r in quality.select_good(table, labels).filter("doc_id % 3 = 0").collect()]
    assert sum(kept) >= 197 and len(kept) - sum(kept) <= 2
    assert quality.select_good(documents, labels.limit(0)).count() == documents.count()
    assert quality.select_good(documents.limit(0), labels).count() == 0
    assert quality.select_good(documents, labels).columns == documents.columns


def test_one_toxic_word_is_enough(spark):
    # made-up documents; "qualdrek" stands for an insult
    rows = [(i, prose(i, 200) + (" qualdrek " if i % 8 == 0 else " ") + prose(5000 + i, 200), int(i % 8 == 0)) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = table.filter("doc_id % 3 > 0").selectExpr("doc_id", "1 AS quality", "toxic")
    kept = [r.toxic for r in quality.select_good(table, labels).filter("doc_id % 3 = 0").collect()]
    toxic, clean = (sum(i % 3 == 0 and (i % 8 == 0) == t for i in range(1600)) for t in (True, False))
    assert sum(kept) <= toxic * 0.05 and len(kept) - sum(kept) >= clean * 0.98


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Say: what is  it? Now.", "what is it?", "somewhat is it?", "what is it?s", "What is\nit", None, "é what is it? what is it?"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "What is it?"), (2, "é"), (3, " ")], "item_id bigint, text string")
    found = sorted(map(tuple, leaks.benchmark_leaks(documents, items).collect()))
    assert found == [(0, 1, 0), (1, 1, 0), (6, 1, 0), (6, 2, 0)]
