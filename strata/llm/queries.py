"""Named queries over a folder of tables: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import collocations, embeddings, leaks, licenses, lines, personal, pieces, quality, search, simhash, tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal.personal_data_report(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with lines kept once among all that are alike."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return lines.dedup_lines(documents)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of each document."""
    return pieces.sampled_pieces(_table(spark, folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in the documents, one row for each."""
    return licenses.license_statements(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return tokens.token_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each such pair."""
    found = leaks.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "distance")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled for their quality."""
    return quality.sampled_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links and group of near duplicates."""
    return embeddings.embedding_groups(_table(spark, folder, "embeddings"))


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best other vectors for every 20th one."""
    found = search.top_k(_table(spark, folder, "embeddings"), "id % 20 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most surely."""
    return collocations.collocations(_table(spark, folder, "documents"))
