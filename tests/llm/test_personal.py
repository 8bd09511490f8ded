"""Exact patterns against a plain search; the learned classifier on votes of known reliability."""

from __future__ import annotations

import hashlib
import random
import re

from strata.llm.personal import fit_classifier, personal_data_report

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": "[0-9]([\x20-]?[0-9])+",
    "phone": "\\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str, int]]:
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                found.append((m.start(), k, kind, m.end()))
    return sorted(found)


def made_up_texts() -> list[str | None]:
    """Invented addresses and numbers, and random strings of the signs that the patterns use."""
    texts = [
        None, "", "a@b.cd_e@f.gh", "x.@-.-", "a@b a@b.c.", "é🙂 a@b.org 1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1 001.02.3.255",
        "4571 4750 0492 1503", "4571475004921503", "4571-4750-0492-1504", "0" * 14, "+1 (635) 555-6187", "+1 635 5", "++49 30 1234567.",
        "call (635) 555-6187 now", "token = \"0641917ea4e9feb9cda83\"", "jo [at] example [dot] org",
        "1" * 50_000, "a" * 50_000, "1." * 30_000, "a@" + "b." * 30_000 + "c", "1 " * 30_000, "+1" + "." * 50_000, "0" * 50_000 + ".0.0.0",
    ]
    draw = random.Random(1)
    texts += ["".join(draw.choices("0123456789.. -+()@ab%_é", k=draw.randint(1, 60))) for _ in range(3000)]
    return texts + ["".join(draw.choices("0123456789", k=16)) + " x" for _ in range(200)]


def test_exact_patterns(spark):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = personal_data_report(spark.createDataFrame(rows, "doc_id bigint, text string, base string")).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = plain_spans(texts[r.doc_id])
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in expected]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in expected) for k in range(4)]
        assert set(listed) <= set(r.spans.split(",")) | {""}


def test_many_matches_in_one_text(spark):
    """A made-up log of 20,000 addresses and numbers: base spans stay, and no learned one overlaps them."""
    text = "1.2.3.4 tel 030 1234 5678 x +49 30 1234567 x " * 20_000
    row = personal_data_report(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (row.n_ip, row.n_phone) == (20_000, 20_000)
    spans = [tuple(map(int, s.split(":")[1:])) for s in row.spans.split(",")]
    assert len(spans) == row.n_spans and all(end <= start for (_, end), (start, _) in zip(spans, spans[1:]))


def test_unreliable_votes_are_outweighed():
    draw = random.Random(2)
    cells: dict[str, int] = {}
    right: dict[str, int] = {}
    for _ in range(20_000):
        true = draw.random() < 0.4
        votes = "|".join(str(int((draw.random() < p) == true)) for p in (0.9, 0.85, 0.8))
        cell = f"phone|{votes}|{int(true) if draw.random() < 0.9 else int(not true)}|0"
        cells[cell] = cells.get(cell, 0) + 1
        right[cell] = right.get(cell, 0) + (1 if true else -1)
    accepted = fit_classifier(cells)
    correct = sum((n + right[c]) / 2 if c in accepted else (n - right[c]) / 2 for c, n in cells.items())
    assert correct / 20_000 > 0.93
    assert fit_classifier({}) == set()
