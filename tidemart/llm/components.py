"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import cut_lineage

#: A small table is spread over no more tasks than leave each so many rows.
_TASK_ROWS = 20_000


def in_fewer_parts(rows: DataFrame, count: int) -> DataFrame:
    """The same rows in as many partitions as count rows need, but enough for all cores.

    Each task leaves files of its own at every shuffle.  Over many steps on a small table, these would take more disk
    than the rows.
    """
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // _TASK_ROWS)))


def join_groups(members: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """Joins what was computed for each value of a long column to the rows that have it.

    Spark has dealt the groups by that column already, and would not move them again to split the rows of a
    very frequent value.  By the column's complement both sides are shuffled for the join, and adaptive
    execution splits such rows.
    """
    complement = F.bitwise_not(column).alias("_complement")
    return (members.select("*", complement).join(groups.select(complement, *(c for c in groups.columns if c != column)),
                                                 "_complement").drop("_complement"))


def _with_smallest(neighbours: DataFrame, count: int) -> DataFrame:
    """Adds to each (node, other) the smallest of the node and all its others."""
    smallest = in_fewer_parts(neighbours.groupBy("node").agg(F.min("other").alias("least")), count)
    return in_fewer_parts(join_groups(neighbours, smallest, "node"), count).withColumn("least", F.least("node", "least"))


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    """Links every larger neighbour of a node to the smallest one."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    return _with_smallest(both, 2 * count).filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest one."""
    smaller = _with_smallest(edges.toDF("node", "other"), count)
    return (smaller.select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))
            .filter("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges (a, b), given as long numbers.

    Each round stores its edges, so a lost executor costs one round.  The number of rounds grows with the
    logarithm of the longest path.  Nodes without an edge to another node don't appear.
    """
    edges = cut_lineage(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        count, edges = now[0], in_fewer_parts(edges, now[0])
        if now == before or not count:
            return edges.toDF("node", "component").union(in_fewer_parts(edges.select("b", "b").distinct(), count))
        before = now
        # No star has more edges than there were before.
        edges = cut_lineage(in_fewer_parts(_small_star(_large_star(edges, count), count), count))
