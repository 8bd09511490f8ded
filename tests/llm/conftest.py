"""Rows with every oddity that the operators promise to handle."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "an er the ing ed on ti sh wh ou re st le ver ung pa é ß ó".split()


def prose(seed: int, words: int) -> str:
    """Made-up prose, so that tests hold no real text."""
    draw = random.Random(seed)
    spoken = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return "".join(w + (".\n" if i % 23 == 22 else " ") for i, w in enumerate(spoken)).strip()


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with nulls, empty, very long, equal and similar texts, repeated rows and extra columns."""
    texts = [prose(i, 20 + 7 * i) for i in range(40)]
    texts += [texts[30], texts[30], texts[31].replace("the", "an", 1), texts[32] + " the end", texts[39][:-40]]
    texts += [None, "", " ", "\n\n", "é", "a  b \n c ", "x" * 70_000, "ab " * 30_000, prose(99, 20_000)]
    texts += ["<|endoftext|> a <|endoftext|>", "▁ ▁▁ <0x41> \t 漢字 \x00 🙂", "the ing ed", "the ing ed"]
    rows = [(i, t, 1, "id") for i, t in enumerate(texts)]
    rows += [(None, texts[5], 2, None), (None, None, None, None), rows[3], rows[3], (7, "another text with an id in use", 3, "")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row bigint, id string")
