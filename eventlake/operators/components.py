"""Connected components of an undirected graph, as iterated DataFrame joins.

The rounds alternate the *large-star* and *small-star* steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is
one aggregation (the smallest neighbour of every node, combined before the
shuffle) and one join; the graph contracts into stars around each
component's smallest node in O(log^2 n) rounds. Each round's edges are
written to the shared folder, so lineage stays short and a lost executor costs one round.

Nodes are compared in binary text order, the order of Spark's string type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import run_folder

MAX_ROUNDS = 64


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct (a, b) with a < b; self loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node of u's neighbourhood."""
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy("u").agg(F.min("v").alias("_mv"))
    return (
        both.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.least("u", "_mv").alias("a"), F.col("v").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to its smallest neighbour."""
    m = e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("_m"))
    moved = (
        e.join(m, e["b"] == m["u"])
        .where(F.col("a") != F.col("_m"))
        .select(F.col("_m").alias("a"), F.col("a").alias("b"))
    )
    return moved.unionByName(m.select(F.col("_m").alias("a"), F.col("u").alias("b"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a root (never a larger endpoint) to a leaf
    that has exactly one edge to a smaller node."""
    ends = e.select(F.col("a").alias("n"), F.lit(0).alias("up")).unionByName(
        e.select(F.col("b").alias("n"), F.lit(1).alias("up"))
    )
    uses = ends.groupBy("n").agg(F.sum("up").alias("up"), F.min("up").alias("low"))
    odd = uses.agg(F.count_if((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("low") == 0))).alias("odd"))
    return odd.first()["odd"] == 0


def _written(e: DataFrame) -> DataFrame:
    path = run_folder(e.sparkSession, "components")
    e.write.parquet(path)
    return e.sparkSession.read.schema(e.schema).parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node: ``component`` is the smallest node of
    its component. ``nodes`` has column ``node``; ``edges`` has ``src, dst``."""
    e = _written(_canonical(edges))
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(e):
            break
        e = _written(_small_star(_large_star(e)))
    else:
        raise RuntimeError("connected components did not converge")
    parent = e.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.select("node").distinct().join(parent, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
