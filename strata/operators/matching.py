"""Near matches between texts, found by keys instead of comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(text: Column) -> Column:
    """Hashes of the text itself and of the text without each one of its characters."""
    places = F.sequence(F.lit(0), F.char_length(text))  # the last one deletes nothing
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.char_length(text)))))
    return F.array_distinct(shorter)


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a text from ``left`` and one from ``right`` that a single edit turns into each other.

    An edit inserts, removes or replaces one character (code point). Each frame has one text
    column and keeps its name. Two such texts share a text with one character deleted at
    most, so they meet in a join on those; the edit distance then settles each pair.
    NULLs match nothing, and repeated texts give one pair.
    """
    a, b = left.columns[0], right.columns[0]
    keys = [df.dropna().distinct().withColumn("_key", F.explode(deletions(F.col(df.columns[0])))) for df in (left, right)]
    return keys[0].join(keys[1], "_key").select(a, b).distinct().filter(F.levenshtein(a, b, 1) == 1)
