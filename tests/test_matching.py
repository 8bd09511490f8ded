"""Near matches against a comparison of all pairs."""

from __future__ import annotations

import random

from strata.operators.matching import one_edit_apart


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_same_as_all_pairs(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("aab é漢", k=draw.randint(0, 5))) for _ in range(400)]
    left, right = texts[:200] + [None, "CU0001", "x" * 3000], texts[200:] + [None, "CU001", "CU0001 ", "CU0010", "x" * 2999 + "y"]
    found = one_edit_apart(spark.createDataFrame([(t,) for t in left], "l string"), spark.createDataFrame([(t,) for t in right], "r string"))
    expected = {(a, b) for a in left for b in right if a is not None and b is not None and one_edit(a, b)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert ("CU0001", "CU0001 ") in expected and ("CU0001", "CU0010") not in expected
