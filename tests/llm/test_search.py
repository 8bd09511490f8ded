"""Vector search against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strata.llm import search

SCHEMA = "vec_id bigint, embedding array<float>, id string"


def slow_top_k(rows: list[tuple], k: int) -> list[tuple]:
    usable = [
        (i, r[0], [math.floor(64 * x) for x in r[1]])
        for i, r in enumerate(rows)
        if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])
    ]
    found = []
    for i, query, terms in usable:
        if query is None or query % 20:
            continue
        scores = [(-sum(a * b for a, b in zip(terms, t)), math.inf if v is None else v, v) for j, v, t in usable if j != i and len(t) == len(terms)]
        found += [(query, rank + 1, v, -s) for rank, (s, _, v) in enumerate(sorted(scores, key=lambda x: x[:2])[:k])]
    return sorted(found, key=str)


@pytest.mark.parametrize("shard,queries,sample", [(8192, 4096, 4096), (37, 5, 64)])
def test_same_as_all_products(spark, monkeypatch, shard, queries, sample):
    for name, value in (("SHARD", shard), ("QUERIES", queries), ("SAMPLE", sample)):
        monkeypatch.setattr(search, name, value)
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=16) / 4).tolist(), "x") for i in range(400)]
    rows += [(400 + i, rows[20][1], "ties") for i in range(30)] + [(20, rows[20][1], "an id in use"), (None, rows[40][1], None)]
    rows += [(500, None, ""), (520, [None] + [1.0] * 15, ""), (540, [float("nan")] * 16, ""), (560, [float("inf")] * 16, "")]
    rows += [(600, [0.0] * 16, "zero"), (620, [], "empty"), (640, [1.0, 2.0], "short"), (641, [3.0, -2.0], "short"), (660, [1e6] * 16, "large")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in search.top_k(table, "id % 20 = 0").collect()]
    assert sorted(found, key=str) == slow_top_k([tuple(r) for r in table.collect()], 20)


def test_bounds_rule_out_only_what_cannot_compete():
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(size=(3000, 64)) * 8)
    postings, query = vectors.T.copy(), vectors[7]
    scores = vectors @ query
    threshold = np.sort(scores)[-20]
    near = search.max_score(query, postings, postings.min(axis=1), postings.max(axis=1), threshold)
    assert set(np.flatnonzero(scores >= threshold)) == set(near)


def test_no_rows(spark):
    assert search.top_k(spark.createDataFrame([], SCHEMA), "id % 20 = 0").count() == 0
