"""Phrases whose words occur together more often than their parts explain, counted in suffix subtrees."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.batches import code_points, mix64, slices, span_hashes
from strata.llm.filters import hash_filter, passes
from strata.operators.materialize import materialize

#: Words in a phrase, at most: the depth at which suffixes are cut.
DEPTH = 3
#: Text bytes handled at once, and word runs counted before a task hands them on.
SLICE, HELD = 2_000_000, 4_000_000
#: Suffixes in a subtree group: bounds the memory of the task that builds it.
BUDGET = 1_000_000
#: Bits of the filters of frequent word runs and of those that exceed the budget; bounds what is broadcast (17 MB).
FILTER_BITS, LARGE_BITS = 27, 23
#: 1 for a space or tab, 2 for a sign that ends a piece.
KIND = np.zeros(65, np.uint8)
KIND[[ord(c) for c in " \t"]] = 1
KIND[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 2
SPACES = re.compile(r"[ \t]+")


class Words:
    """The words of some texts, each with a hash of itself and of the runs of words that begin with it."""

    def __init__(self, part: pa.RecordBatch) -> None:
        codes, text_starts = code_points(part.column("text").to_pylist())
        self.codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
        kind = KIND[np.minimum(codes, 64)]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text = np.searchsorted(text_starts, self.starts, "right") - 1
        piece = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        word = span_hashes(self.codes, self.starts, self.ends)
        seeds = part.column("seed").to_numpy().view(np.uint64)
        #: ``runs[d - 1]``: the hash of the ``d`` words from here on, within ``reach[d - 1]``, whether the piece has so many.
        self.runs, self.reach = [mix64(word ^ seeds[self.text])], [np.ones(len(word), bool)]
        for length in range(1, DEPTH):
            following = np.append(word[length:], np.zeros(min(length, len(word)), np.uint64))
            same = np.zeros(len(word), bool)
            same[:-length] = piece[length:] == piece[:-length]
            self.runs.append(mix64(self.runs[-1] * np.uint64(3) + following))
            self.reach.append(same)


def run_counts(texts: DataFrame, least: int) -> DataFrame:
    """``run`` (hash) and ``n`` of the runs of fewer than ``DEPTH`` words that occur ``least`` times or more."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        runs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(runs.view(np.int64)), pa.array(n)], ["run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in slices(batches, "text", SLICE):
            words = Words(part)
            held += [run[reach] for run, reach in zip(words.runs[:-1], words.reach)]
            if sum(map(len, held)) > HELD:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    runs = texts.select("text", "seed").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
    return runs.filter(F.col("n") >= least)


def suffixes(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``suffix``, ``n``, ``group`` and ``cut``: each word with up to ``DEPTH`` - 1 that follow it in its piece.

    A suffix ends before it holds a run that is too rare for any phrase, so it may be empty;
    each word occurrence has one suffix. Short ones are filled up with spaces.

    Suffixes are grouped by the prefix of their first ``cut`` words: one, or more where the
    shorter prefix occurs more than ``BUDGET`` times, so that no group has many more.
    """
    runs = materialize(run_counts(texts, least))
    groups = 1 + 2 * (runs.agg(F.sum("n")).first()[0] or 0) // BUDGET
    tables = texts.sparkSession.sparkContext.broadcast(
        (hash_filter(runs.select("run"), FILTER_BITS), hash_filter(runs.filter(F.col("n") > BUDGET).select("run"), LARGE_BITS))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, large = tables.value
        for part in slices(batches, "text", SLICE):
            words = Words(part)
            depth, alive = np.zeros(len(words.starts), np.int32), True
            for run, reach in zip(words.runs[:-1], words.reach):
                known = reach & passes(frequent, run)
                alive = alive & known
                depth += alive
            depth += alive & np.append(known[1:], False) & words.reach[-1]
            keys = np.stack([mix64(part.column("seed").to_numpy().view(np.uint64))[words.text], *words.runs])
            _, first, n = np.unique(keys[depth, np.arange(len(depth))], return_index=True, return_counts=True)
            depth, keys = depth[first], keys[:, first]
            prefix = np.ones(len(first), np.int32)
            for length in range(1, DEPTH):
                prefix += (prefix == length) & passes(large, keys[length])
            group = keys[np.minimum(prefix, depth), np.arange(len(first))] % np.uint64(groups)
            text = words.codes.tobytes().decode("utf-32-le", "surrogatepass")
            starts = words.starts[first]
            ends = np.where(depth > 0, words.ends[first + np.maximum(depth, 1) - 1], starts)
            filled = [" " * (DEPTH - max(d, 1)) for d in range(DEPTH + 1)]
            found = [SPACES.sub(" ", text[a:b]) + filled[d] for a, b, d in zip(starts.tolist(), ends.tolist(), depth.tolist())]
            langs = part.column("lang").take(pa.array(words.text[first]))
            columns = [langs, pa.array(found, pa.string()), pa.array(n), pa.array(group.astype(np.int64)), pa.array(prefix)]
            yield pa.record_batch(columns, ["lang", "suffix", "n", "group", "cut"])

    return texts.select("lang", "text", "seed").mapInArrow(cut, "lang string, suffix string, n bigint, group bigint, cut int")


def phrase_counts(leaves: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of each run of words in the suffixes that occurs ``least`` times or more.

    The subtree of each group is built on its own, and the number of times that a run of words
    occurs is the total of the leaves below its node. The root, an empty phrase, has all words.
    """

    def build(group: pa.Table) -> pa.Table:
        words = pc.split_pattern(group.column("suffix").combine_chunks(), " ").flatten().dictionary_encode()
        langs = group.column("lang").combine_chunks()
        levels = np.vstack([langs.dictionary_encode().indices.to_numpy(), words.indices.to_numpy().reshape(-1, DEPTH).T])
        order = np.lexsort(levels[::-1])
        levels, n, cut = levels[:, order], group.column("n").to_numpy()[order], group.column("cut").to_numpy()[order]
        missing = pc.index(words.dictionary, "").as_py()
        begins, nodes = np.arange(len(order)) == 0, []
        for depth in range(DEPTH + 1):
            begins |= np.diff(levels[depth], prepend=-1) != 0
            starts = np.flatnonzero(begins)
            totals = np.add.reduceat(n, starts)
            # A node above the prefix of its group has leaves in other groups too.
            shown = ((totals >= least) | (depth < cut[starts])) & ((levels[depth][starts] != missing) | (depth == 0))
            at = starts[shown]
            spelled = [words.dictionary.take(pa.array(level[at])) for level in levels[1 : depth + 1]]
            phrase = pc.binary_join_element_wise(*spelled, " ") if depth else pa.array([""] * len(at), pa.string())
            sizes = np.full(len(at), depth, np.int32)
            nodes.append(pa.table({"lang": langs.take(pa.array(order[at])), "phrase": phrase, "size": sizes, "n": totals[shown]}))
        return pa.concat_tables(nodes)

    nodes = leaves.groupBy("group").applyInArrow(build, "lang string, phrase string, size int, n bigint")
    return nodes.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0))


def collocations(
    documents: DataFrame, least: int = 10, top: int = 2000, lang_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """The ``top`` phrases of 2 to ``DEPTH`` words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Letters A to Z count as small. Signs ``.,;:!?`` and line ends cut a text into pieces, and
    spaces and tabs cut these into words. A phrase occurs ``a`` times, ``least`` or more, within
    pieces. Cut in two where that scores lowest (ties: the shorter first part), its parts occur
    ``l`` and ``r`` times, and its score is a * a / (l * r) in millionths, rounded down, which is
    high where the parts rarely occur apart. ``n`` is the number of words of the language.
    Phrases that are part of a longer one at least half as frequent are left out. Ties go to
    the more frequent phrase, then by text.

    A null text counts as empty, a null language as ``und``. Repeated rows count as often as
    they occur. Languages without a phrase, and so empty tables, give no rows.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.xxhash64(lang).alias("seed"))
    counts = materialize(phrase_counts(suffixes(texts, least), least))
    phrases = counts.filter("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') AS left", "array_join(slice(words, k + 1, size(words)), ' ') AS right"
    )
    part = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    cuts = cuts.join(part, ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    a, l, r = (f"CAST({c} AS DECIMAL(14,0))" for c in "alr")
    scored = cuts.withColumn("score", F.expr(f"CAST(1000000 AS DECIMAL(7,0)) * {a} * {a} DIV ({l} * {r})"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.filter("size(words) > 2").select(
        "lang", "a",
        F.explode(F.expr(
            "flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1),"
            " i -> array_join(slice(words, i, s), ' '))))"
        )).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter("longer IS NULL OR 2 * longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(counts.filter("size = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
