"""Reachability and dependency levels on many small directed graphs at once.

Graphs are told apart by key columns (a project), and every step is a join or an
aggregation on those keys plus a node, so the work spreads over all projects and no
graph is gathered into one task.  Each loop round extends known paths by one edge;
the number of rounds is the longest shortest path (or the longest dependency chain),
not the number of nodes, and every round's result is checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import cut_lineage


def reachable(edges: DataFrame, roots: DataFrame, keys: Sequence[str], include_roots: bool = True) -> DataFrame:
    """Every node reachable from each root, with the length of the shortest path.

    edges: keys + src + dst.  roots: keys + root.  Returns keys + root + node + depth.
    With include_roots each root is listed at depth 0 and never again; without it a root
    appears only if a path of one or more edges leads back to it (a cycle).
    """
    keys = list(keys)
    links = cut_lineage(edges.select(*keys, "src", "dst").distinct())
    roots = roots.select(*keys, "root").distinct()
    if include_roots:
        frontier = roots.select(*keys, "root", F.col("root").alias("node"), F.lit(0).cast("bigint").alias("depth"))
    else:
        frontier = (roots.join(links.withColumnRenamed("src", "root"), [*keys, "root"])
                    .select(*keys, "root", F.col("dst").alias("node"), F.lit(1).cast("bigint").alias("depth"))
                    .distinct())
    # Each round's new rows are stored once; the union of stored rounds is what is known.
    frontier = cut_lineage(frontier)
    reached = frontier
    while frontier.take(1):
        step = (frontier.join(links.withColumnRenamed("src", "node"), [*keys, "node"])
                .select(*keys, "root", F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth"))
                .distinct())
        frontier = cut_lineage(step.join(reached, [*keys, "root", "node"], "left_anti"))
        reached = reached.unionByName(frontier)
    return reached


def build_levels(nodes: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dependency level of every node: 0 without parents, else 1 + the largest parent level.

    nodes: keys + node.  edges: keys + parent + child, both ends among the nodes.
    Returns keys + node + level; level is NULL for nodes on a cycle or below one, since
    such nodes never see all their parents placed.
    """
    keys = list(keys)
    nodes = nodes.select(*keys, "node").distinct()
    links = cut_lineage(edges.select(*keys, "parent", "child").distinct())
    parent_count = links.groupBy(*keys, F.col("child").alias("node")).agg(F.count(F.lit(1)).alias("_parents"))
    waiting = cut_lineage(nodes.join(parent_count, [*keys, "node"], "left")
                          .select(*keys, "node", F.coalesce("_parents", F.lit(0)).alias("_parents")))
    placed = cut_lineage(waiting.filter(F.col("_parents") == 0)
                         .select(*keys, "node", F.lit(0).cast("bigint").alias("level")))
    newest = placed
    while newest.take(1):
        # Only children of nodes placed in the last round can become complete now.
        touched = (links.join(newest.select(*keys, F.col("node").alias("parent")), [*keys, "parent"])
                   .select(*keys, F.col("child").alias("node")).distinct())
        ready = (touched.join(links.withColumnRenamed("child", "node"), [*keys, "node"])
                 .join(placed.select(*keys, F.col("node").alias("parent"), "level"), [*keys, "parent"])
                 .groupBy(*keys, "node").agg(F.count(F.lit(1)).alias("_placed"),
                                             (F.max("level") + 1).alias("level"))
                 .join(waiting, [*keys, "node"])
                 .filter(F.col("_placed") == F.col("_parents"))
                 .select(*keys, "node", "level"))
        newest = cut_lineage(ready)
        placed = placed.unionByName(newest)
    return nodes.join(placed, [*keys, "node"], "left")
