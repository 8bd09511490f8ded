"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize


def _hang_under_least(links: DataFrame, every: bool) -> DataFrame:
    """Point the neighbours of each node at the least node among them and itself.

    ``every``: all larger neighbours move, else the smaller ones and the node itself.
    """
    if every:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written, so that the join below has no side that is already dealt by node.
        least = materialize(around.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        return around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def _finished(links: DataFrame) -> bool:
    """Whether every linked node is either the least of its component or has its only link to that one."""
    ends = links.selectExpr("a AS id", "1 AS up", "0 AS down").union(links.selectExpr("b", "0", "1"))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 OR up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every node that has a link.

    ``links`` has two bigint columns. Rounds of a distributed union-find shorten the
    paths to each component's least node; they number about the logarithm of the
    longest path. Each round is two joins on a node with one row for each node on one
    side, so that it is broadcast if small, and else adaptive execution can split a node
    with very many links. Repeated
    links, links of a node to itself and links with a null end are harmless; no links
    give no rows.
    """
    a, b = links.columns
    # Each round reads the links several times, so what finds them must run before.
    links = links.dropna().select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b")
    links = materialize(links.distinct())
    while not _finished(links):
        # Where all are linked with all, most links become equal in the first half of a round.
        links = materialize(_hang_under_least(links, True).distinct())
        links = materialize(_hang_under_least(links, False).distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
