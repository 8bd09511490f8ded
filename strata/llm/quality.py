"""Quality selection by importance resampling between hashed n-gram and word models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import SLICE_BYTES, code_points, mix64, slices, windows_hash

#: Characters in an n-gram, and bits of the hash that stands for it.
GRAM, BITS = 6, 18
#: Bits of the hash that stands for a word.
WORD_BITS = 20
#: N-grams in the passages of which the least likely one weighs a document.
PASSAGE = 64
#: Labelled good documents used, at most: half of them fit the target model, half set the cut.
LABELLED = 100_000


def buckets(codes: np.ndarray) -> np.ndarray:
    return windows_hash(codes, GRAM) >> np.uint32(32 - BITS)


def words(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each run of letters; ASCII letters count as lower case."""
    lower = np.where(codes < 128, codes | np.uint32(32), codes)
    letter = (lower >= 97) & (lower <= 122) | (codes >= 0xC0) & (codes >> 8 != 0x20) & (codes >> 6 != 0xC0)
    begins = letter & ~np.concatenate([[False], letter[:-1]])
    first = np.flatnonzero(begins)
    if not len(first):
        return first, first
    place = np.arange(len(codes))
    place -= np.maximum.accumulate(np.where(begins, place, 0))
    mixed = mix64((place.astype(np.uint64) << np.uint64(32)) + lower + np.uint64(1))
    mixed[~letter] = 0
    hashed = mix64(np.add.reduceat(mixed, first)) >> np.uint64(64 - WORD_BITS)
    return np.searchsorted(starts, first, "right") - 1, hashed.astype(np.int64)


def worst_words(texts: list[str], log_ratio: np.ndarray) -> np.ndarray:
    """For each text the least log ratio of a word (infinite without words)."""
    text, word = words(*code_points(texts))
    weights = np.full(len(texts), np.inf)
    np.minimum.at(weights, text, log_ratio[word])
    return weights


def worst_passages(texts: list[str], log_ratio: np.ndarray) -> np.ndarray:
    """For each text the least sum of log ratios over ``PASSAGE`` successive n-grams (or all, if fewer)."""
    codes, starts = code_points(texts)
    lengths = np.diff(starts) - GRAM  # n-grams that lie in the text
    sums = np.concatenate([[0.0], np.cumsum(log_ratio[buckets(codes)], dtype=np.float64)])
    weights = np.zeros(len(texts))
    some = np.flatnonzero(lengths > 0)
    width = np.minimum(lengths[some], PASSAGE)
    for i in some[width < PASSAGE]:
        weights[i] = sums[starts[i] + lengths[i]] - sums[starts[i]]
    long = some[width == PASSAGE]
    if len(long):
        passages = sums[PASSAGE:] - sums[:-PASSAGE]
        bounds = np.column_stack([starts[long], starts[long] + lengths[long] - PASSAGE + 1]).ravel()
        weights[long] = np.minimum.reduceat(passages, bounds)[::2]
    return weights


@dataclass(frozen=True)
class Selection:
    """A fitted model: the log ratios of n-grams and of words between target and raw text, how many times
    its log ratio a word weighs, and the least key kept."""

    log_ratios: object
    word_scale: float
    least_key: float
    seed: int

    def keys(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"):
        """A column of ``documents``: log importance weight plus Gumbel noise that the row's id decides."""
        log_ratios, scale, seed = self.log_ratios, self.word_scale, self.seed

        @F.arrow_udf("double")
        def key(text: pa.Array, row: pa.Array) -> pa.Array:
            grams, of_words = log_ratios.value
            weights = _weights(text, lambda t: np.minimum(worst_passages(t, grams), scale * worst_words(t, of_words)))
            draw = (mix64(row.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) >> np.uint64(12)) + 0.5
            return pa.array(weights - np.log(-np.log(draw * 2.0**-52)))

        return key(F.col(text_column).cast("string"), F.xxhash64(F.lit(seed), F.col(id_column)))


def _weights(text: pa.Array, weigh: Callable[[list[str]], np.ndarray]) -> np.ndarray:
    parts = slices(iter([pa.record_batch([text], ["text"])]), "text", SLICE_BYTES)
    return np.concatenate([np.zeros(0), *(weigh([t or "" for t in part.column("text").to_pylist()]) for part in parts)])


def fit_selection(
    documents: DataFrame,
    good: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    kept_share: float = 0.998,
    seed: int = 0,
) -> Selection:
    """Fit the models and the cut. ``good`` has one column, the ids of documents like those wanted.

    The raw model counts the character n-grams of all documents, the target model those of
    half of the good ones. A document weighs as much as its worst passage, so that neither
    its length nor good text around a bad passage decides. One word hardly changes a passage,
    so words have models of their own, which count the documents that hold them, and the worst
    word decides if it weighs less. Words are scaled so that either measure alone would cut off
    the same share of good documents. Keeping the k largest sums of log
    weight and Gumbel noise samples k documents in proportion to their weights, without
    replacement. k follows from ``kept_share``, the share of the other good documents that
    has to be among them.

    At most ``LABELLED`` good ids are used, chosen by their hash.
    """
    ids = good.toDF("id").dropna().distinct().orderBy(F.xxhash64("id"), "id").limit(LABELLED).toArrow().column("id").to_numpy()
    spark = documents.sparkSession
    fitting, cutting = (np.sort(ids[i::2]) for i in range(2))
    shared = spark.sparkContext.broadcast(fitting)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, 1 << BITS), np.int64)
        raw_words, target_words = np.zeros((2, 1 << WORD_BITS), np.int64)
        for part in slices(batches, "text"):
            codes, starts = code_points([t or "" for t in part.column("text").to_pylist()])
            found = buckets(codes)
            raw += np.bincount(found, minlength=1 << BITS)
            wanted = np.isin(part.column("id").to_numpy(zero_copy_only=False), shared.value)
            target += np.bincount(found[np.repeat(wanted, np.diff(starts))], minlength=1 << BITS)
            text, word = words(codes, starts)
            held = np.unique(text << WORD_BITS | word)
            text, word = held >> WORD_BITS, held & (1 << WORD_BITS) - 1
            np.add.at(raw_words, word, 1)
            np.add.at(target_words, word[wanted[text]], 1)
        raw, target = np.concatenate([raw, raw_words]), np.concatenate([target, target_words])
        used = np.flatnonzero(raw)
        yield pa.record_batch([pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["gram", "raw", "target"])

    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    counts = rows.mapInArrow(count, "gram bigint, raw bigint, target bigint").groupBy("gram").agg(F.sum("raw"), F.sum("target"))
    gram, *sums = (c.to_numpy() for c in counts.toArrow().columns)
    both = np.zeros((2, (1 << BITS) + (1 << WORD_BITS)))  # n-grams, then words
    both[:, gram] = sums
    (raw, target), (raw_words, target_words) = both[:, : 1 << BITS], both[:, 1 << BITS :]
    raw = (raw + 0.5) / (raw + 0.5).sum()
    prior = (1 << BITS) / 20  # pseudo-counts, dealt as in raw text, so that unseen n-grams weigh little
    log_ratio = np.log((target + prior * raw) / (target.sum() + prior) / raw).astype(np.float32)
    # One document is added to both counts, so that a word weighs little unless many good documents should hold it.
    expected = raw_words * (target_words.sum() / max(raw_words.sum(), 1))
    word_ratio = np.log((target_words + 1) / (expected + 1)).astype(np.float32)

    log_ratios = spark.sparkContext.broadcast((log_ratio, word_ratio))
    chosen = spark.sparkContext.broadcast(cutting)

    @F.arrow_udf("boolean")
    def held_out(row: pa.Array) -> pa.Array:
        return pa.array(np.isin(row.to_numpy(zero_copy_only=False), chosen.value))

    known = documents.filter(held_out(F.col(id_column).cast("bigint")))

    @F.arrow_udf("double")
    def passage(text: pa.Array) -> pa.Array:
        return pa.array(_weights(text, lambda t: worst_passages(t, log_ratios.value[0])))

    @F.arrow_udf("double")
    def word(text: pa.Array) -> pa.Array:
        return pa.array(_weights(text, lambda t: worst_words(t, log_ratios.value[1])))

    def least(*columns):
        return [F.percentile_approx(c, 1 - kept_share, 100_000) for c in columns]

    text = F.col(text_column).cast("string")
    of_passage, of_word = known.select(passage(text).alias("passage"), word(text).alias("word")).agg(*least("passage", "word")).first()
    scale = of_passage / of_word if of_word and max(of_passage, of_word) < 0 else 1.0
    model = Selection(log_ratios, scale, float("-inf"), seed)
    cut = known.select(model.keys(known, id_column, text_column).alias("key")).agg(*least("key")).first()[0]
    return model if cut is None else replace(model, least_key=cut)


def good_ids(labels: DataFrame) -> DataFrame:
    """The documents labelled as of good quality and not toxic."""
    return labels.filter("quality = 1 AND toxic = 0").select(F.col("doc_id").cast("bigint"))


def select_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The sampled documents, with all their columns.

    Texts without words and shorter than an n-gram, null ones included, have weight 1 and pass with those.
    Repeated rows share their fate, rows with a null id are weighed like others. Without
    labelled good documents all stay.
    """
    model = fit_selection(documents, good_ids(labels))
    return documents.filter(model.keys(documents) >= model.least_key)


def sampled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``sampling_key`` of the documents sampled for their quality."""
    model = fit_selection(documents, good_ids(labels))
    keyed = documents.select("doc_id", model.keys(documents).alias("sampling_key"))
    return keyed.filter(F.col("sampling_key") >= model.least_key)
