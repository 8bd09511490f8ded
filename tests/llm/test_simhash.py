"""SimHash groups against every pair of fingerprints computed one by one."""

from __future__ import annotations

import re

import xxhash

from strata.llm.simhash import keep_one_of_each_group, near_duplicates


def slow_fingerprint(text: str) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows: list[tuple]) -> list[tuple]:
    prints = [slow_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group)]


def test_same_as_all_pairs(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    found = [tuple(r) for r in near_duplicates(documents).collect()]
    assert sorted(found, key=str) == sorted(slow_groups(rows), key=str)


def test_one_of_each_group_stays(documents):
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 30 in ids and 40 not in ids and 41 not in ids
    assert keep_one_of_each_group(documents.limit(0)).count() == 0
