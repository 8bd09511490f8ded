"""Connected components of links."""

from __future__ import annotations

from strata.llm import components


def test_search_ends_once_all_hang_under_their_least(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, write=components.materialize: written.append(1) or write(df))
    star = [(i, 1) for i in range(2, 50)] + [(1, 7), (60, 61), (61, 60), (5, 5), (None, 3), (3, None)]
    expected = {i: 1 for i in range(1, 50)} | {60: 60, 61: 60}
    found = components.connected_components(spark.createDataFrame(star, "a bigint, b bigint")).collect()
    assert len(found) == len(expected) and dict(found) == expected
    assert len(written) == 1  # no round was needed

    chain = [(i, i + 1) for i in range(-20, 20)] + [(100, 30), (100, 40), (40, 35)]
    expected = {i: -20 for i in range(-20, 21)} | {i: 30 for i in (30, 35, 40, 100)}
    found = components.connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert len(found) == len(expected) and dict(found) == expected
