"""Token counts from pieces counted once for each distinct pre-token."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import code_points, mix64, slices, span_hashes
from strata.operators.materialize import materialize

#: Pre-tokens with at least this share of all occurrences are counted within the tasks. There
#: can't be more than its inverse, which bounds what is broadcast; the others are joined.
FREQUENT = 1 / 2_000_000
#: Distinct pre-tokens that a task gathers before it hands them on.
HELD = 200_000
#: The white space of regular expressions.
WHITE = np.array([i for i in range(0x3001) if chr(i).isspace()], np.uint32)
#: A space that doesn't stand alone between two other characters.
SPACES = re.compile(r" (?:(?!\S)|(?<!\S ))")
ALONE = re.compile(r"(?<=\S) (?=\S)")


def pre_tokens(text: str) -> list[str]:
    """The text cut at single spaces, where byte-level tokenizers always begin a new token.

    A space belongs to what follows it. As all but the first part have one, it is left out
    there, and the first is marked by a space instead.
    """
    parts = ALONE.split(text) if SPACES.search(text) else text.split(" ")
    parts[0] = " " + parts[0]
    return parts


def spelled(part: str) -> str:
    """The text that a part from ``pre_tokens`` stands for."""
    return part[1:] if part.startswith(" ") else " " + part


def part_keys(parts: list[str]) -> np.ndarray:
    """A 64-bit key of each part from ``pre_tokens``."""
    codes, starts = code_points(parts)
    first = codes[starts[:-1]] == 32
    return mix64(span_hashes(codes, starts[:-1] + first, starts[1:] - 1) + first)


class Parts:
    """The parts that ``pre_tokens`` gives for some texts, with the ``keys`` that ``part_keys`` gives for them, and their ``text``."""

    def __init__(self, texts: list[str]) -> None:
        codes, text_starts = code_points(texts)
        black = ~np.isin(codes, WHITE)
        cuts = np.flatnonzero(codes == 32)
        cuts = cuts[(cuts > 0) & black[cuts - 1] & black[np.minimum(cuts + 1, len(codes) - 1)]]
        self.starts = np.sort(np.concatenate([text_starts[:-1], cuts + 1]))
        self.ends = np.sort(np.concatenate([text_starts[1:] - 1, cuts]))
        self.text = np.searchsorted(text_starts, self.starts, "right") - 1
        self.first = np.append(True, self.text[1:] != self.text[:-1])
        self.keys = mix64(span_hashes(codes, self.starts, self.ends) + self.first)
        self.joined = "\n".join(texts)

    def spelled(self, chosen: np.ndarray) -> list[str]:
        """The parts at the places ``chosen``."""
        spans = zip(self.starts[chosen].tolist(), self.ends[chosen].tolist(), self.first[chosen].tolist())
        return [" " * first + self.joined[a:b] for a, b, first in spans]


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only take memory
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` of each document.

    ``tokenizer_file``, read where the job is started, defines a byte-level BPE tokenizer of
    the ``tokenizers`` library. The counts are those that it gives for the whole texts without
    begin, end or added special tokens. Texts that hold strings of its special tokens are
    rare and are encoded directly.

    A null text counts as empty, rows with a null id are counted like others, and rows equal
    in id and text give one row.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    settings = json.loads(definition)
    if settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["pre_tokenizer"]["add_prefix_space"] or settings["normalizer"]:
        raise ValueError("the tokenizer must be byte-level, without normalizer or prefix space")
    special = [t["content"] for t in settings["added_tokens"]]
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                if not any(s in text for s in special):
                    seen.update(pre_tokens(text))
            if len(seen) > HELD:
                yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["part", "n"])
                seen = Counter()
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["part", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for part in slices(batches, "part"):
            encoded = tokenizer.encode_batch_fast([spelled(p) for p in part.column("part").to_pylist()], add_special_tokens=False)
            keys = pa.array(part_keys(part.column("part").to_pylist()).view(np.int64))
            yield pa.record_batch([*part.columns, pa.array([len(e) for e in encoded], pa.int64()), keys], ["part", "n", "pieces", "key"])

    parts = texts.select("text").mapInArrow(gather, "part string, n bigint").groupBy("part").agg(F.sum("n").alias("n"))
    parts = materialize(parts.mapInArrow(encode, "part string, n bigint, pieces bigint, key bigint"))
    least = (parts.agg(F.sum("n")).first()[0] or 0) * FREQUENT
    frequent = parts.filter(F.col("n") >= least).select("key", "pieces").toArrow()
    keys = frequent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    known = documents.sparkSession.sparkContext.broadcast((keys[order], frequent.column("pieces").to_numpy()[order].astype(np.int32)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, (keys, pieces) = None, known.value
        for part in slices(batches, "text"):
            texts = part.column("text").to_pylist()
            whole = [i for i, text in enumerate(texts) if any(s in text for s in special)]
            if whole and tokenizer is None:  # few tasks need one, and it takes much memory
                tokenizer = _tokenizer(definition)
            direct = [len(tokenizer.encode(texts[i], add_special_tokens=False)) for i in whole]
            for i in whole:
                texts[i] = ""
            parts = Parts(texts)
            at = np.searchsorted(keys, parts.keys)
            at[at == len(keys)] = 0
            found = keys[at] == parts.keys if len(keys) else np.zeros(len(at), bool)
            found |= parts.starts == parts.ends  # empty texts
            counted = np.where(parts.starts == parts.ends, 0, pieces[at]) if len(keys) else np.zeros(len(at), np.int64)
            sums = np.bincount(parts.text[found], counted[found], len(texts)).astype(np.int64)
            sums[whole] = direct
            # Rare parts, once for each text.
            others = np.flatnonzero(~found)
            _, one, n = np.unique(mix64(parts.keys[others] + parts.text[others].astype(np.uint64)), return_index=True, return_counts=True)
            others, rows = others[one], part.column("row")
            yield pa.record_batch(
                [
                    pa.concat_arrays([rows, rows.take(pa.array(parts.text[others]))]),
                    pa.array([str(r) for r in rows.to_pylist()] + parts.spelled(others), pa.string()),
                    pa.concat_arrays([pa.nulls(len(rows), pa.int64()), pa.array(n)]),
                    pa.concat_arrays([pa.array(sums), pa.nulls(len(others), pa.int64())]),
                ],
                ["row", "part", "n", "known"],
            )

    row = F.xxhash64("id", "text").alias("row")
    # The sum of a row's frequent parts goes under a key of its own, so that one join serves both.
    counted = texts.select(row, "text").mapInArrow(add_up, "row bigint, part string, n bigint, known bigint")
    sums = (
        counted.join(parts.filter(F.col("n") < least).select("part", "pieces"), "part", "left")
        .groupBy("row")
        .agg(F.sum(F.coalesce("known", F.col("n") * F.col("pieces"))).alias("pieces"), F.count("known").alias("copies"))
    )
    sizes = texts.select(row, "id", F.octet_length("text").cast("bigint").alias("n_bytes")).dropDuplicates(["row"])
    return sizes.join(sums, "row").select("id", "n_bytes", F.expr("pieces DIV copies").alias("n_tokens"))


def token_report(documents: DataFrame, tokenizer_folder: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(documents, os.path.join(folder, "byte_bpe_50k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
