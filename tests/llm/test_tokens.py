"""Token counts against the library's own encoding of whole texts, and sampled pieces by round trip."""

from __future__ import annotations

import os
from collections import Counter
from math import log

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import pieces, tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("frequent", [tokens.FREQUENT, 0.01, 2])
def test_counts_are_those_of_the_library(documents, monkeypatch, frequent):
    monkeypatch.setattr(tokens, "FREQUENT", frequent)
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = set()
    for r in documents.collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        expected.add((r.doc_id, len((r.text or "").encode()), n, n > 1024))
    found = [tuple(r) for r in tokens.token_report(documents, FOLDER).collect()]
    assert set(found) == expected
    assert len(found) == documents.selectExpr("doc_id", "coalesce(text, '')").distinct().count()


@pytest.mark.parametrize("text", ["a  b", "\x1c \x1d a", "a \n\n  b", "  ", " a ", "it's  we'll\t x", "a  b\r\n c"])
def test_cuts_never_change_the_tokens(text):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    parts = [tokens.spelled(p) for p in tokens.pre_tokens(text)]
    assert "".join(parts) == text
    assert sum(len(library.encode(p).ids) for p in parts) == len(library.encode(text).ids)


def test_pieces_decode_to_every_text(documents):
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    encoded = pieces.encode_pieces(documents, model, seed=3)
    decoded = pieces.decode_pieces(encoded, model).collect()
    assert Counter((r.id, r.text) for r in decoded) == Counter((r.doc_id, r.text) for r in documents.collect())
    again = pieces.encode_pieces(documents.repartition(7), model, seed=3)
    assert Counter(map(str, encoded.collect())) == Counter(map(str, again.collect()))
    other = pieces.encode_pieces(documents, model, seed=4)
    assert Counter(map(str, encoded.collect())) != Counter(map(str, other.collect()))


def test_runs_of_spaces_get_their_pieces(spark):
    """Made-up indented text takes few pieces, and the report tells that each text comes back."""
    rows = [(1, "a" + " " * 160 + "b"), (2, " " * 5000), (3, "x\n        y  z"), (4, None), (5, "")]
    found = {r.doc_id: r for r in pieces.sampled_pieces(spark.createDataFrame(rows, "doc_id bigint, text string"), FOLDER).collect()}
    assert all(r.lossless for r in found.values())
    assert found[1].n_pieces < 80 and found[2].n_pieces < 2500 and found[4].pieces is None and found[5].pieces == []


def test_segmentations_are_drawn_by_their_weights():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        vocabulary = pieces.Vocabulary(file.read(), 0.3)

    def ways(word: str) -> dict[tuple[int, ...], float]:
        if not word:
            return {(): 1.0}
        found = {}
        for end in range(1, len(word) + 1):
            if word[:end] in vocabulary.pieces:
                piece, weight = vocabulary.pieces[word[:end]]
                found |= {(piece, *rest): weight * w for rest, w in ways(word[end:]).items()}
        return found

    expected = ways(" then")
    total = sum(expected.values())
    ids, ends = pieces.encode_texts(vocabulary, ["then"] * 40_000, np.arange(40_000, dtype=np.uint64))
    drawn = Counter(tuple(part.tolist()) for part in np.split(ids, ends[:-1]))
    assert set(drawn) <= set(expected)
    distance = sum(n / 40_000 * log(n / 40_000 / (expected[w] / total)) for w, n in drawn.items())
    assert distance < 0.002
