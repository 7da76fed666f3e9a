"""Iterative graph algorithms as rounds of DataFrame joins.

Every round is a handful of shuffled joins and aggregations; between rounds
the state is checkpointed to the session's checkpoint folder so the lineage
(and the plan) stays short and a lost executor only repeats the last round.
The number of rounds grows with the logarithm of the chain length (pointer
jumping) or with the graph's diameter (breadth-first search), never with the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.lineage import cut as _cut


def follow_to_root(links: DataFrame, node: str = "id", parent: str = "parent") -> DataFrame:
    """For every node with an outgoing link, the end of its chain of links.

    ``links`` holds one row per node that points to a parent; a node without
    a row is a chain end.  Returns ``(id, root, depth)`` where ``depth`` is
    the number of links followed.  Pointer jumping: each round replaces a
    node's ancestor by its ancestor's ancestor, so a chain of length d is
    resolved in about log2(d) rounds.  Chains must end (no cycles).
    """
    edges = links.select(F.col(node).alias("id"), F.col(parent).alias("anc"))
    linked = edges.select(F.col("id").alias("anc"), F.lit(False).alias("_end"))
    state = (edges.join(linked, "anc", "left")
             .select("id", "anc", F.lit(1).cast("long").alias("depth"),
                     F.col("_end").isNull().alias("done")))
    state = _cut(state)
    while not state.where(~F.col("done")).isEmpty():
        ahead = state.select(F.col("id").alias("anc"), F.col("anc").alias("_anc2"),
                             F.col("depth").alias("_d2"), F.col("done").alias("_done2"))
        moved = (state.where(~F.col("done")).join(ahead, "anc")
                 .select("id", F.col("_anc2").alias("anc"),
                         (F.col("depth") + F.col("_d2")).alias("depth"),
                         F.col("_done2").alias("done")))
        state = _cut(state.where(F.col("done")).unionByName(moved))
    return state.select("id", F.col("anc").alias("root"), "depth")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph given as an edge list.

    Returns ``(node, label)`` where ``label`` is the smallest node id of the
    component.  Min-label propagation with shortcutting: each round a node
    takes the smallest label among itself and its neighbours, then jumps to
    the label of its label.  Aggregations are partial before the shuffle, so
    a hub node with a huge number of edges is reduced map-side.
    """
    both = (edges.select(F.col(src).alias("node"), F.col(dst).alias("nbr"))
            .unionByName(edges.select(F.col(dst).alias("node"), F.col(src).alias("nbr")))
            .where(F.col("node") != F.col("nbr"))
            .distinct())
    both = _cut(both)
    labels = _cut(both.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "nbr")
                             .withColumnRenamed("label", "_offer"), "nbr")
                   .select("node", F.col("_offer").alias("label"), F.lit(None).alias("old")))
        best = (offered.unionByName(labels.withColumn("old", F.col("label"))).groupBy("node")
                .agg(F.min("label").alias("label"), F.max("old").alias("old")))
        jumped = (best.join(best.select(F.col("node").alias("label"),
                                        F.col("label").alias("_via")), "label", "left")
                  .select("node", F.least("label", F.coalesce("_via", "label")).alias("label"), "old"))
        jumped = _cut(jumped)
        labels = jumped.drop("old")
        if jumped.where("label != old").isEmpty():
            return labels


def bfs_levels(edges: DataFrame, source, src: str = "src", dst: str = "dst") -> DataFrame:
    """Hop distance from ``source`` to every node reachable over directed
    ``edges``; returns ``(node, level)`` with the source at level 0.

    Frontier expansion: each round joins only the newest frontier to the
    edges and removes nodes already reached, so every edge is expanded once.
    """
    adj = _cut(edges.select(F.col(src).alias("node"), F.col(dst).alias("next")))
    start = adj.where(F.col("node") == F.lit(source)).select("node").limit(1)
    reached = _cut(start.withColumn("level", F.lit(0)))
    frontier = reached
    level = 0
    while not frontier.isEmpty():
        level += 1
        nxt = (frontier.join(adj, "node").select(F.col("next").alias("node")).distinct()
               .join(reached, "node", "left_anti")
               .withColumn("level", F.lit(level)))
        frontier = _cut(nxt)
        reached = _cut(reached.unionByName(frontier))
    return reached
