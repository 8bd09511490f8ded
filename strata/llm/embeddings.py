"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.operators.materialize import materialize

#: Vectors on which the cells are fitted, at most: the cells decide on the work, not on the links.
SAMPLE = 16_384
#: Vectors of a cell that one task compares with as many others.
BLOCK = 8_192


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.array(vectors.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_k_means(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of at most ``cells`` cells, by cosine."""
    centroids = np.unique(rows[:: max(1, len(rows) // cells)][:cells], axis=0)
    for _ in range(rounds):
        home = (rows @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return np.unique(centroids, axis=0)


def cells_of(rows: np.ndarray, centroids: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether the row is at home there, for each cell that a row belongs to or visits.

    A row's home is the nearest centroid. The plane between two homes separates their
    rows, so a row can only be linked across it if it lies within the linking distance of
    the plane. It visits the cells of lower number for which that holds: each linked pair
    then meets in exactly one cell, the home of one of the two at least.
    """
    scores = rows @ centroids.T
    home = scores.argmax(axis=1)
    reach = np.sqrt(2 - 2 * min_cosine) + 1e-9
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    visits = scores[np.arange(len(rows)), home][:, None] - scores <= reach * apart[home]
    visits &= np.arange(len(centroids)) < home[:, None]
    guest, cell = np.nonzero(visits)
    at_home = np.arange(len(rows) + len(guest)) < len(rows)
    return np.concatenate([np.arange(len(rows)), guest]), np.concatenate([home, cell]), at_home


def link_block(left: np.ndarray, right: np.ndarray, same: bool, copies: np.ndarray, min_cosine: float):
    """Links between the rows of two blocks (or within one, ``same``): for each row of both,
    one after the other, how many rows it is linked to, copies included, and the first row of its group."""
    shift = 0 if same else len(left)
    links, root = np.zeros(shift + len(right), np.int64), np.arange(shift + len(right))
    for start in range(0, len(left), 512):
        end = min(start + 512, len(left))
        near = left[start:end] @ right.T >= min_cosine
        if same:
            near[np.arange(len(near)), start + np.arange(len(near))] = False
        links[start:end] += near @ copies[shift:]
        if not same:
            links[shift:] += copies[start:end] @ near
        for i in np.flatnonzero(near.any(axis=1)):
            roots = np.unique(np.append(root[shift + np.flatnonzero(near[i])], root[start + i]))
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    return links, root


def cosine_links(vectors: DataFrame, min_cosine: float, cells: int) -> DataFrame:
    """``key``, ``links`` and ``root`` of the distinct ``vectors`` (key, space, embedding, copies).

    Vectors are compared if their ``space`` is equal. Each row says how many vectors a task
    found linked to ``key``, and one that they are connected with.
    """
    sample = vectors.select("embedding", F.size("embedding").alias("size")).orderBy(F.xxhash64("key")).limit(SAMPLE)
    table = sample.toArrow()
    sizes = table.column("size").to_numpy()
    fitted = {
        int(n): spherical_k_means(unit_rows(table.column("embedding").filter(pa.array(sizes == n))), cells)
        for n in np.unique(sizes)
    }

    def place(batches):
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                centroids = fitted.get(int(n), np.eye(1, int(n)))
                row, cell, home = cells_of(unit_rows(part.column("embedding")), centroids, min_cosine)
                part = part.take(pa.array(row))
                yield pa.record_batch([*part.columns, pa.array(cell), pa.array(home)], [*part.schema.names, "cell", "home"])

    placed = materialize(
        vectors.mapInArrow(place, "key bigint, space bigint, embedding array<double>, copies bigint, cell bigint, home boolean")
    )
    sizes = placed.groupBy("space", "cell").agg(
        F.ceil(F.count_if(F.col("home")) / BLOCK).alias("homes"), F.ceil(F.count_if(~F.col("home")) / BLOCK).alias("guests")
    )
    # Blocks 0 to homes - 1 hold the rows at home; each is compared with itself and all later blocks.
    # Guests of a cell without such rows have nothing to be compared with there.
    dealt = placed.join(sizes.filter("homes > 0"), ["space", "cell"]).withColumn(
        "block", F.expr("IF(home, pmod(hash(key), homes), homes + pmod(hash(key), greatest(guests, 1)))")
    )
    paired = dealt.withColumn(
        "other", F.explode(F.expr("sequence(0L, IF(home, homes + guests, homes) - 1)"))
    ).select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))

    def compare(table: pa.Table) -> pa.Table:
        at = table.column("block").to_numpy()
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        order = np.argsort(at, kind="stable")
        table = table.take(pa.array(order))
        rows, copies = unit_rows(table.column("embedding")), table.column("copies").to_numpy()
        cut = len(rows) if first == second else int((at == first).sum())
        links, root = link_block(rows[:cut], rows if first == second else rows[cut:], first == second, copies, min_cosine)
        linked, keys = np.flatnonzero(links), table.column("key").to_numpy()
        return pa.table({"key": keys[linked], "links": links[linked], "root": keys[root[linked]]})

    columns = ["key", "embedding", "copies", "block", "first", "second", "space", "cell"]
    return (
        paired.select(*columns)
        .groupBy("space", "cell", "first", "second")
        .applyInArrow(compare, "key bigint, links bigint, root bigint")
    )


def embedding_groups(embeddings: DataFrame, min_cosine: float = 0.98, cells: int = 16) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row of ``embeddings``.

    Two vectors are linked if their labels are equal and not null and their cosine, in
    double precision, is ``min_cosine`` or more. A group is all that links connect; its
    least ``vec_id`` names it, and only that one is kept. All links are found: the k-means
    cells, fitted on a bounded sample, only save comparisons.

    Equal vectors are compared once, with their number as weight. A vector that is null,
    empty, zero or holds null or non-finite components links with nothing, as do vectors
    of different lengths. Rows that repeat a ``vec_id`` count as vectors of their own.
    """
    usable = F.expr(
        "label IS NOT NULL AND embedding IS NOT NULL"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
        " AND exists(embedding, x -> x != 0)"
    )
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).select(
        "vec_id", "embedding", F.when(usable, F.xxhash64("label", F.size("embedding"))).alias("space")
    ).withColumn("key", F.when(F.col("space").isNotNull(), F.xxhash64("space", "embedding")))
    ids = rows.select("vec_id", "key")
    vectors = materialize(
        rows.dropna(subset=["key"])
        .groupBy("key")
        .agg(
            F.first("space").alias("space"), F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"),
        )
    )
    found = materialize(cosine_links(vectors.drop("vec_id"), min_cosine, cells))
    groups = connected_components(found.select("key", "root"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    nodes = materialize(
        vectors.select("key", "vec_id", F.col("copies").alias("weight"))
        .join(links, "key", "left")
        .join(groups.withColumnRenamed("id", "key"), "key", "left")
        .select("key", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "key").alias("root"))
    )
    # Written, so that a group that holds much of all vectors can be split in the join.
    least = materialize(nodes.groupBy("root").agg(F.min("vec_id").alias("least")))
    return ids.join(nodes.join(least, "root").select("key", "n_links", "least"), "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("least", "vec_id"), F.lit(True)).alias("kept"),
    )
