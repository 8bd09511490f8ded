"""Delivered CSV files on disk, read into the shape of the landing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.materialize import materialize


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of the files at ``<folder>/<delivery_id>/<file_name>``, where the
    name may have folders: ``delivery_id``, ``file_name``, ``line_number`` (from 1) and
    ``line``; ``line_id`` is unique, and ``delivered_at`` is when the file was last changed.

    Lines end in a line feed; the last may have none. A leading byte-order mark is kept.
    Large files are read in blocks by many tasks. A line's number is its place in its
    block plus the lines of the file's blocks before.
    """
    folder = folder.rstrip("/")
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/((?:source_[^/]+/)?[^/]+)$", 2)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = materialize(
        lines.select(
            F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/(?:source_[^/]+/)?[^/]+$", 1).cast("bigint").alias("delivery_id"),
            name.alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("line"),
        )
    )
    key = ["delivery_id", "file_name"]
    earlier = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy(*key, "block")
        .agg(F.min("line_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(*key, "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    )
    return lines.join(blocks, [*key, "block"]).select(
        "line_id", "delivery_id", "file_name", "delivered_at",
        (F.col("line_id") + F.col("shift")).cast("int").alias("line_number"), "line",
    )
