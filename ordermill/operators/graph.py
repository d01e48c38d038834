"""Graph algorithms over edge DataFrames, run as iterated joins and aggregations.

Each iteration is a join of the edges with the current node values and a
grouped aggregation; the node table is checkpointed every few iterations so
that plans stay short and a lost executor only costs the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import cut_lineage


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each edge (``src``, ``dst``), without duplicates or self loops."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-independent hash sums of a set of edges; equal sets have equal fingerprints."""
    h = F.xxhash64("src", "dst").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h), F.sum(F.xxhash64("dst", "src").cast("decimal(20,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``component``: the least node id of each node's connected component.

    Alternates two steps until the edges stop changing: every node links its
    larger neighbours to its least neighbour, then every node links its smaller
    neighbours and itself to the least of them.  Each component ends as a star
    around its least node.  The number of rounds grows with the logarithm of
    the number of nodes, not with the diameter, and is not limited.
    """
    links = cut_lineage(undirected(edges).where(F.col("src") > F.col("dst")))
    seen = _fingerprint(links)
    while seen[0]:
        arcs = undirected(links)
        least = arcs.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        larger = arcs.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        larger = larger.where(F.col("src") != F.col("dst")).distinct()
        least = larger.groupBy("src").agg(F.min("dst").alias("least"))
        smaller = larger.join(least, "src").where(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        links = cut_lineage(smaller.unionByName(least.withColumnRenamed("least", "dst")).distinct())
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    stars = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.select("node").join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, rounds_per_check: int = 5) -> DataFrame:
    """``node``, ``degree``, ``rank`` over an undirected, unweighted graph.

    Power iteration of ``r(v) = (1 - d) / N + d * sum(r(u) / degree(u))``
    over the neighbours ``u`` of ``v``; every node of the edge list has a
    neighbour, so the ranks keep summing to 1.  Ends when no rank moves by more
    than ``tolerance`` of itself in a round.  Each round shrinks the movement by
    the damping factor, so it always ends.
    """
    arcs = cut_lineage(undirected(edges))
    degree = cut_lineage(arcs.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree")))
    n = max(1, degree.count())
    ranks = degree.select("node", "degree", F.lit(1.0 / n).alias("rank"))
    moved = 1.0
    while moved is not None and moved > tolerance:
        for step in range(1, rounds_per_check + 1):
            share = ranks.select(F.col("node").alias("src"), (F.col("rank") / F.col("degree")).alias("share"))
            incoming = arcs.join(share, "src").groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("s"))
            rank = F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("s", F.lit(0.0))
            ranks = ranks.withColumnRenamed("rank", "before").join(incoming, "node", "left").select("node", "degree", "before", rank.alias("rank"))
            ranks = ranks if step == rounds_per_check else ranks.drop("before")
        ranks = cut_lineage(ranks)
        moved = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
        ranks = ranks.drop("before")
    return ranks
