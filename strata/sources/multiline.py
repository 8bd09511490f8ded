"""Records of landed CSV files whose quoted fields contain line breaks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize
from strata.operators.sequence import kept_position
from strata.schemas import BRONZE, VARCHAR_LIMIT, text_columns
from strata.sources import landing

#: A record can't span more lines: each line break is a character of a text field, which has a limit.
MOST_BREAKS = VARCHAR_LIMIT * max(len(text_columns(schema)) for schema in BRONZE.values())


def loadable_lines(lines: DataFrame) -> DataFrame:
    """``delivery_id`` and ``line_number`` of the lines that their kind's ingest loads."""
    parsed = [landing.parse_kind(lines, table).filter("reason IS NULL") for table in landing.FILE_KINDS.values()]
    return reduce(DataFrame.unionAll, [p.select("delivery_id", "line_number") for p in parsed])


def multiline_pairs(data: DataFrame) -> DataFrame:
    """``delivery_id``, ``first_line``, ``last_line`` and ``record`` of the records that span lines.

    A field that spans lines begins and ends on lines with an odd number of quotes, and all
    lines between have an even number. So each such line is joined with the next one, and the
    text is parsed. Of records that would overlap, the one that begins first counts, then
    the next one that begins after it: every second one in an unbroken chain.

    The odd lines of a file are numbered in blocks and found by their numbers, so a
    file of any size spreads over many tasks.
    """
    key = "delivery_id"
    odd = F.expr("(length(line) - length(replace(line, '\"'))) % 2 = 1")
    numbered = kept_position(data.select(key, "line_number", odd.alias("odd")), key, "line_number", "odd").filter("odd")
    numbered = materialize(numbered.select(key, F.col("line_number").alias("first_line"), "position"))
    following = numbered.select(key, F.col("first_line").alias("last_line"), (F.col("position") - 1).alias("position"))
    pairs = numbered.join(following, [key, "position"]).filter(F.col("last_line") - F.col("first_line") <= MOST_BREAKS)
    spanned = pairs.withColumn("line_number", F.explode(F.sequence("first_line", "last_line")))
    joined = (
        spanned.join(data, [key, "line_number"])
        .groupBy(key, "position", "first_line", "last_line", "file_name", "delivered_at")
        .agg(F.array_sort(F.collect_list(F.struct("line_number", "line"))).alias("lines"))
        .withColumn("line", F.array_join("lines.line", "\n"))
    )
    joined = materialize(joined.drop("lines"))
    as_lines = joined.select(F.lit(None).cast("bigint").alias("line_id"), key, "file_name", "delivered_at", F.col("first_line").alias("line_number"), "line")
    good = loadable_lines(as_lines).select(key, F.col("line_number").alias("first_line"), F.lit(True).alias("good"))
    # Records that follow each other without a gap have the same difference between both counts.
    chained = kept_position(
        joined.join(good, [key, "first_line"], "left").withColumn("good", F.coalesce("good", F.lit(False))), key, "position", "good", "nth"
    ).filter("good").withColumn("chain", F.expr("position - nth"))
    chained = materialize(chained)
    begins = chained.groupBy(key, "chain").agg(F.min("position").alias("begin"))
    chosen = chained.join(begins, [key, "chain"]).filter("(position - begin) % 2 = 0")
    return chosen.select(key, "first_line", "last_line", F.col("line").alias("record"))


def csv_records(lines: DataFrame) -> DataFrame:
    """The records of all landed files without their headers: ``delivery_id``, ``first_line``, ``last_line``, ``record``, ``loadable``.

    Lines belong to one record if a field in quotes goes on from the first to the last and
    the file kind's ingest would load them together; a stray quote costs only its own
    line. ``record`` is the text as stored, lines joined by line feeds. Empty lines outside
    such fields are left out. Files of unknown kinds have no loadable records.
    """
    data = lines.filter("line_number != 1")
    spanning = materialize(multiline_pairs(data))
    covered = spanning.select("delivery_id", F.explode(F.sequence("first_line", "last_line")).alias("line_number"))
    single = landing.with_line_text(data).filter("is_data").join(covered, ["delivery_id", "line_number"], "left_anti")
    good = loadable_lines(data).withColumn("loadable", F.lit(True))
    single = single.join(good, ["delivery_id", "line_number"], "left").select(
        "delivery_id", F.col("line_number").alias("first_line"), F.col("line_number").alias("last_line"),
        F.col("line").alias("record"), F.coalesce("loadable", F.lit(False)).alias("loadable"),
    )
    return single.unionByName(spanning.withColumn("loadable", F.lit(True)))
