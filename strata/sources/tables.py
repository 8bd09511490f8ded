"""Read bronze tables stored as Parquet, with the declared schema enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import BRONZE, BRONZE_TABLES


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.

    Missing columns are an error: schemas are fixed, never inferred.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, ``<folder>/<name>.parquet``, conformed to its bronze schema."""
    return conform(spark.read.parquet(f"{folder}/{name}.parquet"), BRONZE[name])


def read_all_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six raw tables keyed by table name."""
    return {name: read_bronze(spark, folder, name) for name in BRONZE_TABLES}


def read_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing log: one row per physical line of every delivered CSV file."""
    return spark.read.parquet(f"{folder}/extract_lines.parquet").select(
        F.col("line_id").cast("bigint"),
        F.col("delivery_id").cast("bigint"),
        F.col("file_name").cast("string"),
        F.col("delivered_at").cast("timestamp_ntz"),
        F.col("line_number").cast("int"),
        F.col("line").cast("string"),
    )
