"""Exact top-k search by inner product: MaxScore over blocks of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.materialize import materialize

#: Vectors in a shard, and queries that one task answers over a shard.
SHARD, QUERIES = 8_192, 4_096
#: Vectors, at most, whose scores set each query's first threshold; they decide on the work, not on the results.
SAMPLE = 4_096
#: Terms that are probed between two looks at which vectors can still compete.
PROBED = 4


def integer_terms(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``row`` (unique), ``id`` and ``terms``: the components times ``scale``, rounded down.

    Left out are vectors that are null, hold null or non-finite components, or are so long
    that a score could exceed 64 bits.
    """
    found = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    found = found.filter("vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x))")
    terms = F.transform("vector", lambda x: F.floor(x * scale))  # stays at the largest number beyond 64 bits
    found = found.select("id", terms.alias("terms")).filter(f"aggregate(terms, 0D, (sum, x) -> sum + double(x) * x) < {float(2**62)}D")
    return found.select(F.monotonically_increasing_id().alias("row"), "id", "terms")


def matrix(terms: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as the rows of a matrix."""
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks()
    return terms.flatten().to_numpy(zero_copy_only=False).reshape(len(terms), width)


def max_score(query: np.ndarray, postings: np.ndarray, least: np.ndarray, most: np.ndarray, threshold: float) -> np.ndarray:
    """The vectors of a shard whose score with ``query`` may reach ``threshold``, and no others that a bound rules out.

    ``postings`` has one row a term, with each vector's component; ``least`` and ``most`` are
    its extremes. A term adds at most its bound to a score. The terms of the smallest bounds,
    which can't reach the threshold together, are not essential: the others' postings are
    added up first, and then these terms are probed, largest bound first, only for vectors
    that can still compete.
    """
    bounds = np.maximum(query * least, query * most)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0.0)  # what the terms from here on can add
    slack = 1e-12 * np.abs(bounds).sum()  # sums of very large components are rounded
    essential = int((rest[:-1] >= threshold - slack).sum()) if np.isfinite(threshold) else len(query)
    chosen = order[:essential]
    scores = query[chosen] @ postings[chosen]
    alive = np.flatnonzero(scores + rest[essential] >= threshold - slack)
    scores = scores[alive]
    for start in range(essential, len(query), PROBED):
        if not len(alive):
            break
        probed = order[start : start + PROBED]
        scores = scores + query[probed] @ postings[np.ix_(probed, alive)]
        compete = scores + rest[min(start + PROBED, len(query))] >= threshold - slack
        alive, scores = alive[compete], scores[compete]
    return alive


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        enough = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        enough = np.arange(len(scores))
    return enough[np.lexsort((ids[enough], -scores[enough]))[:k]]


def top_k(
    vectors: DataFrame, queries: str, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` best vectors for each query.

    The rows for which the SQL condition ``queries`` (on ``id``) holds are searched for among
    all other rows. A component x counts as floor(``scale`` * x); the score is the inner
    product, exact, with ties to the smaller id (null last). A query with fewer than ``k``
    others gets them all.

    Vectors that are null, hold null or non-finite components, or have a squared length of 2^62
    or more after scaling take no part. Vectors of different lengths aren't compared. Rows that
    repeat an id are vectors of their own: each is found, and each is a query. No rows give none.

    Vectors are dealt into shards and queries into blocks, and each task answers one block
    over one shard, so the work grows with queries times vectors but no task does. A query's
    threshold begins at its k-th best score in a bounded sample.
    """
    rows = materialize(integer_terms(vectors, id_column, vector_column, scale)).withColumn("width", F.size("terms"))
    is_query = F.coalesce(F.expr(queries), F.lit(False))
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).toArrow()

    def first_threshold(batches):
        for batch in batches:
            widths, thresholds = batch.column("width").to_numpy(), np.full(batch.num_rows, -np.inf)
            for width in np.unique(widths[widths > 0]).tolist():
                known = sample.filter(pa.array(sample.column("width").to_numpy() == width))
                at = np.flatnonzero(widths == width)
                if len(known) <= k:
                    continue
                others, other_rows = matrix(known.column("terms"), width).astype(float), known.column("row").to_numpy()
                for part in np.array_split(at, len(at) // 512 + 1):
                    taken = batch.take(pa.array(part))
                    scores = matrix(taken.column("terms"), width).astype(float) @ others.T
                    scores[taken.column("row").to_numpy()[:, None] == other_rows] = -np.inf
                    reached = np.partition(scores, len(known) - k, axis=1)[:, len(known) - k]
                    thresholds[part] = reached - 1e-12 * np.abs(reached)
            yield pa.record_batch([*batch.columns, pa.array(thresholds)], [*batch.schema.names, "threshold"])

    asked = rows.filter(is_query).mapInArrow(first_threshold, "row bigint, id bigint, terms array<bigint>, width int, threshold double")
    counts = rows.groupBy("width").agg(
        F.ceil(F.count("*") / SHARD).alias("shards"), F.ceil(F.count_if(is_query) / QUERIES).alias("blocks")
    )
    part_of = "pmod(xxhash64(row), {})".format
    dealt = (
        rows.withColumn("threshold", F.lit(None).cast("double")).join(counts.filter("blocks > 0"), "width")
        .withColumns({"shard": F.expr(part_of("shards")), "block": F.explode(F.expr("sequence(0L, blocks - 1)"))})
        .unionByName(
            asked.join(counts, "width").withColumns(
                {"block": F.expr(part_of("blocks")), "shard": F.explode(F.expr("sequence(0L, shards - 1)"))}
            )
        )
    )

    def answer(table: pa.Table) -> pa.Table:
        asks = table.column("threshold").is_valid()
        asked, held = table.filter(asks), table.filter(pc.invert(asks))
        result = {"query": [], "query_id": [], "id": [], "score": []}
        if len(held) and len(asked):
            width = table.column("width")[0].as_py()
            exact, wanted = matrix(held.column("terms"), width), matrix(asked.column("terms"), width)
            postings = np.ascontiguousarray(exact.T, dtype=float)
            least, most = postings.min(axis=1), postings.max(axis=1)
            own, ids = held.column("row").to_numpy(), held.column("id").fill_null(2**63 - 1).to_numpy()
            for query, row, threshold in zip(wanted, asked.column("row").to_numpy(), asked.column("threshold").to_numpy()):
                near = max_score(query.astype(float), postings, least, most, threshold)
                near = near[own[near] != row]
                scores = exact[near] @ query
                chosen = best(scores, ids[near], k)
                result["id"].append(near[chosen])
                result["score"].append(scores[chosen])
            repeats = pa.array(np.repeat(np.arange(len(asked)), list(map(len, result["id"]))))
            return pa.table(
                {
                    "query": asked.column("row").take(repeats),
                    "query_id": asked.column("id").take(repeats),
                    "id": held.column("id").take(pa.array(np.concatenate(result["id"]))),
                    "score": np.concatenate(result["score"]),
                }
            )
        return pa.table({name: pa.array([], pa.int64()) for name in result})

    # The tasks are few rows but much work, so their number must not follow from their size.
    tasks = 2 * (counts.agg(F.sum(F.col("shards") * F.col("blocks"))).first()[0] or 1)
    dealt = dealt.select("row", "id", "terms", "width", "threshold", "shard", "block").repartition(tasks, "width", "shard", "block")
    merged = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (
        dealt.groupBy("width", "shard", "block").applyInArrow(answer, "query bigint, query_id bigint, id bigint, score bigint")
        .withColumn("rank", F.row_number().over(merged))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
