"""Graph algorithms over edge DataFrames, iterated with joins and aggregations.

Each round is one join of the edges with the current node values and one
aggregation; the node table is checkpointed to the shared checkpoint folder
every round, which cuts the growing lineage and lets a lost executor be
recovered from the last round instead of from the start.  Only a few numbers per
round (the convergence measure, and for PageRank the dangling mass) reach
the driver: every join over nodes or edges is a merge join, since a table that is
just small enough to broadcast would pass through the driver again in every round
and pile up there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.storage import ensure_checkpoint_dir


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest node id reachable from every node (``node``, ``component``).

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected.  Every round hangs the larger neighbours of each
    node below its smallest neighbour, then does the same with the smaller
    ones, so that components shrink to stars around their smallest node in a
    number of rounds that grows with the logarithm of their size.  Fails rather than
    return labels that have not settled within ``max_rounds``.
    """
    ensure_checkpoint_dir(spark)
    pairs = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
        .checkpoint()
    )
    state = None
    for _ in range(max_rounds):
        found = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if found == state or not found[0]:
            stars = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            return nodes.select("node").distinct().join(stars.hint("merge"), "node", "left").select(
                "node", F.coalesce("component", "node").alias("component")
            )
        state = found
        both = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(pairs.select("lo", "hi"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.filter("other > node").join(least.hint("merge"), "node").select(
            F.col("other").alias("node"), F.least("least", "node").alias("other")
        )
        large = large.distinct()
        root = large.groupBy("node").agg(F.min("other").alias("root"))
        small = large.join(root.hint("merge"), "node").filter("other != root").select("other", "root")
        pairs = root.union(small).toDF("hi", "lo").distinct().checkpoint()
    raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 200,
) -> DataFrame:
    """Stationary scores of a random walk over weighted edges (``node``, ``score``).

    ``edges`` has ``src``, ``dst`` and ``weight``.  With probability
    ``damping`` the walk follows an out-edge in proportion to its weight,
    otherwise it jumps to a uniformly chosen node; nodes without out-edges
    always jump.  Scores sum to 1.  Fails rather than return scores that have
    not settled within ``max_rounds``.
    """
    ensure_checkpoint_dir(spark)
    weighted = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out = weighted.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = (
        weighted.join(out.hint("merge"), "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")).checkpoint()
    )
    nodes = weighted.select(F.col("src").alias("node")).union(weighted.select(F.col("dst").alias("node"))).distinct()
    has_out = out.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out.hint("merge"), "node", "left").select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    nodes = nodes.checkpoint()
    n = nodes.count()
    scores = nodes.select("node", "has_out", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling_mass = F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0))
    dangling = scores.agg(dangling_mass).first()[0]
    for _ in range(max_rounds):
        inflow = (
            transitions.join(scores.hint("merge"), transitions.src == scores.node)
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping) / n
        nxt = scores.join(inflow.hint("merge"), "node", "left").select(
            "node",
            "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(float(n)))).alias(
                "score"
            ),
            F.col("score").alias("_prev"),
        )
        nxt = nxt.checkpoint()
        # One pass gives the change of this round and the dangling mass of the next.
        delta, dangling = nxt.agg(F.sum(F.abs(F.col("score") - F.col("_prev"))), dangling_mass).first()
        scores = nxt.drop("_prev")
        if delta < tolerance:
            return scores.select("node", "score")
    raise RuntimeError(f"scores did not settle within {max_rounds} rounds")
