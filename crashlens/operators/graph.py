"""Graph algorithms over edge tables: connected components and weighted PageRank.

Both are iterative DataFrame jobs.  Every round (or every few rounds) is
written to the shared checkpoint folder and read back, which cuts the lineage,
keeps plans small, and means a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    """Directed (u, v) rows for each undirected edge (x, y), both directions."""
    return edges.select(F.col("x").alias("u"), F.col("y").alias("v")).unionByName(
        edges.select(F.col("y").alias("u"), F.col("x").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the least node of its neighbourhood."""
    sym = _both_ways(edges)
    least = sym.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least(F.col("u"), F.col("mv")).alias("m"))
    return sym.join(least, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("x"), F.col("m").alias("y")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the least of those neighbours."""
    lower = _both_ways(edges).where(F.col("v") < F.col("u"))
    least = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = lower.join(least, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    own = least.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return moved.unionByName(own).where(F.col("x") != F.col("y")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a node to a centre that points nowhere,
    and every node has one centre: then each centre is its component's least node.

    One job: per node, how many edges leave it and whether any edge enters it.
    """
    roles = edges.select(F.col("x").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("y").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    per_node = roles.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    bad = per_node.agg(F.count_if((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0)))).first()[0]
    return bad == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each node with the least node of its connected component.

    ``edges`` has columns ``x`` and ``y`` of one orderable type (scalars or
    structs); self-loops and repeats are ignored.  Alternates the large-star
    and small-star steps of Kiveris et al. (2014), which converges in a
    logarithmic number of rounds, unlike label propagation, which needs as many
    rounds as the graph's diameter.  Every round is written out and read back.
    Returns ``node, component``.
    """
    current = edges.where(F.col("x") != F.col("y")).select(
        F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")
    ).distinct()
    current = materialize(current, "components")
    for _ in range(max_rounds):
        current = materialize(_small_star(_large_star(current)), "components")
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components have not converged after {max_rounds} rounds")
    nodes = _both_ways(edges).select(F.col("u").alias("node")).distinct()
    labelled = nodes.join(current.select(F.col("x").alias("node"), F.col("y").alias("component")), "node", "left")
    return labelled.select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size``: the number of nodes sharing the component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def weighted_pagerank(
    weighted_edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 100,
    rounds_per_cut: int = 10,
    broadcast_nodes: int = 1_000_000,
) -> DataFrame:
    """PageRank over an undirected weighted graph.

    ``weighted_edges`` has ``a, b, weight`` with one row per undirected pair.
    Each round every node v gets ``(1 - damping) / N + damping * sum_u score(u)
    * weight(u, v) / weight(u)``, where ``weight(u)`` is u's total link weight.
    Stops after ``max_rounds`` or once a round changes the scores by less than
    ``tolerance`` in total (checked every ``rounds_per_cut`` rounds, when the
    scores are written out).  Returns ``node, score``.
    """
    directed = weighted_edges.select(
        F.col("a").alias("u"), F.col("b").alias("v"), F.col("weight").cast("double").alias("w")
    ).unionByName(
        weighted_edges.select(F.col("b").alias("u"), F.col("a").alias("v"), F.col("weight").cast("double").alias("w"))
    )
    out_weight = directed.groupBy("u").agg(F.sum("w").alias("wu"))
    transitions = directed.join(out_weight, "u").select(
        "u", "v", (F.col("w") / F.col("wu")).alias("p"), F.lit(False).alias("own")
    )
    nodes = materialize(transitions.select(F.col("u").alias("node")).distinct(), "pagerank_nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    # A zero-weight edge from each node to itself carries its current score
    # through the same join, so each round reads the previous scores once and
    # the plan grows linearly with the rounds between cuts.
    own = nodes.select(
        F.col("node").alias("u"), F.col("node").alias("v"), F.lit(0.0).alias("p"), F.lit(True).alias("own")
    )
    transitions = materialize(transitions.unionByName(own), "pagerank_edges").persist(StorageLevel.MEMORY_AND_DISK)
    teleport = (1.0 - damping) / n
    scores = nodes.select("node", F.lit(1.0 / n).alias("score"), F.lit(None).cast("double").alias("previous"))
    # The score table has one row per node; with the node count known, it is
    # broadcast to the edge partitions only below ``broadcast_nodes`` rows, and
    # joined by a shuffle above that.
    small = n <= broadcast_nodes

    def step(current: DataFrame) -> DataFrame:
        side = current.select(F.col("node").alias("u"), "score")
        moved = transitions.join(F.broadcast(side) if small else side, "u")
        return moved.groupBy(F.col("v").alias("node")).agg(
            (F.lit(teleport) + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score"),
            F.max(F.when(F.col("own"), F.col("score"))).alias("previous"),
        )

    done = 0
    try:
        while done < max_rounds:
            for _ in range(min(rounds_per_cut, max_rounds - done)):
                scores = step(scores)
                done += 1
            scores = materialize(scores, "pagerank_scores")
            change = scores.agg(F.sum(F.abs(F.col("score") - F.col("previous")))).first()[0]
            if change is not None and change < tolerance:
                break
    finally:
        transitions.unpersist()
    return scores.select("node", "score")
