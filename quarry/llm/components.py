"""Connected components of large graphs, by joins and aggregations only.

Rounds of "large star" and "small star" steps (Kiveris et al., Connected Components in MapReduce
and Beyond) reconnect every node to smaller neighbours until each hangs on the smallest node of
its component. The number of rounds grows with the logarithm of the graph, not with its diameter.

Both sides of every join are shuffled. A small file can hold millions of edges, which would fill the
memory of Spark's driver if they were broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.runtime import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """``node`` and ``component``, its component's least node, for every node of ``edges``.

    ``edges`` has two columns of 64-bit integers; direction, repeats and loops don't matter, and
    edges with a null are left out. Nodes that only have loops are not returned.
    """
    spark = edges.sparkSession
    # Each step reads the edges more than once; the caller's plan should run only once.
    edges = materialize(edges.toDF("u", "v").where("u <> v"), spark, label)
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), spark, label)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
