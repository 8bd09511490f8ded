"""Vector groups against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm import embeddings


def slow_groups(rows: list[tuple]) -> list[tuple]:
    def usable(r):
        return r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])

    links = [set() for _ in rows]
    for i, a in enumerate(rows):
        for j in range(i):
            b = rows[j]
            if usable(a) and usable(b) and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    links[i].add(j)
                    links[j].add(i)
    result = []
    for i, r in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen)
        result.append((r[0], len(links[i]), least, r[0] == least))
    return result


@pytest.mark.parametrize("block", [8192, 16])
def test_same_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    # chains of near vectors, so that groups reach beyond the links of one vector
    rows = [(i, (centres[i % 12] + draw.normal(size=8) * 0.14 * (i % 5)).tolist(), i % 2) for i in range(240)]
    rows += [(300 + i, rows[7][1], 1) for i in range(30)] + [(400, [2 * x for x in rows[7][1]], 1)]
    rows += [(500, None, 1), (501, [0.0] * 8, 1), (502, [None] + [1.0] * 7, 1), (503, [float("nan")] * 8, 1)]
    rows += [(504, rows[0][1], None), (505, [], 1), (506, [1.0, 2.0], 1), (507, [1.0, 2.0], 1), (508, [float("inf")] * 8, 1)]
    # rare labels: some cells are visited, but home to none of their vectors
    rare = draw.normal(size=(40, 32))
    rows += [(600 + i, (rare[i % 40] + draw.normal(size=32) * 0.05).tolist(), 10 + i % 40) for i in range(100)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    stored = [tuple(r) for r in table.collect()]
    found = [tuple(r) for r in embeddings.embedding_groups(table).collect()]
    assert sorted(found) == sorted(slow_groups(stored))


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert embeddings.embedding_groups(table).count() == 0
