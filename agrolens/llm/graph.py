"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.common import stored


def _follow(edges: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """`edges` with `column` replaced by its parent, where it has one."""
    p = parents.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return edges.join(p, F.col(column) == F.col("_node"), "left").withColumn(column, F.coalesce("_root", column)).drop("_node", "_root")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the smallest node that links reach.

    Every node hooks onto its smallest neighbour, chains of hooks are
    shortened by half until all point to their end, and edges are redrawn
    between these ends, until no edge is left. Each step is a table on shared
    storage, and a node with very many edges only enters sums and joins that
    Spark can split.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "graph-edges")
    found = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("root")), "graph-hooks")
        while True:
            shorter = stored(_follow(hooks.withColumn("before", F.col("root")), "root", hooks), "graph-hooks")
            hooks = shorter.drop("before")
            if shorter.where("before != root").isEmpty():
                break
        found = hooks if found is None else stored(_follow(found, "root", hooks), "graph-found")
        edges = stored(_follow(_follow(edges, "a", hooks), "b", hooks).where("a != b").distinct(), "graph-edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if found is None else found
