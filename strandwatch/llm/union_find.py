"""Union-find (connected components) over an edge list, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from strandwatch.llm.steps import Materializer
from strandwatch.operators.scaling import join_skewed


def _canonicalize_links(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, directing each from the larger ``node`` to the smaller ``target``."""
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("target")
    return (
        edges.filter(col("a") != col("b"))
        .groupBy(*endpoints)
        .agg(bool_or("moved").alias("moved"))
    )


def union_find(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Return ``node, root`` for a two-column edge list. A root is its component's smallest node and has no row.

    Each iteration attaches every node to its smallest neighbour, moves its other edges to the parents of
    their endpoints, and shortcuts parent edges to the grandparent (Liu and Tarjan, 2019). Path lengths halve,
    the table never grows, and a high-degree node costs only a partial aggregate and a splittable join.
    """
    pointers = materializer(
        _canonicalize_links(edges.toDF("a", "b").withColumn("moved", lit(True)))
    )
    while not pointers.filter("moved").isEmpty():
        parents = pointers.groupBy("node").agg(F.min("target").alias("parent"))
        with_parents = join_skewed(pointers, parents, ["node"], "left")
        with_parents = join_skewed(
            with_parents, parents.toDF("target", "onward"), ["target"], "left"
        )
        is_parent_edge = col("target") == col("parent")
        updated_edges = with_parents.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("a"),
            coalesce("onward", "target").alias("b"),
            (~is_parent_edge | col("onward").isNotNull()).alias("moved"),
        )
        pointers = materializer(_canonicalize_links(updated_edges))
    return pointers.select("node", col("target").alias("root"))
