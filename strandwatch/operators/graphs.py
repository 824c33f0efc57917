"""Graph algorithms built on joins and aggregations, checkpointed to limit recomputation after executor loss."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from strandwatch.operators.scaling import join_skewed
from strandwatch.sources.storage import materialize

CHECKPOINT_INTERVAL = 5
ALL_NODES_SENTINEL = ""


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the undirected edges ``a, b``. A component's ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the neighbour
    with the lowest hash, shrinking the graph by a constant factor per iteration regardless of topology.
    High-degree nodes cost only a partial aggregation.
    """
    mappings = []
    edges = materialize(edges.select("a", "b").distinct())
    for iteration in count():
        candidates = edges.select(
            explode(array("a", "b")).alias("node"), array("a", "b").alias("ends")
        )
        candidates = candidates.select("node", explode("ends").alias("choice"))
        representative = min_by("choice", xxhash64(lit(iteration), "choice")).alias(
            "component"
        )
        mapping = materialize(candidates.groupBy("node").agg(representative))
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("a", "into_a"), "a")
            .join(mapping.toDF("b", "into_b"), "b")
            .filter(col("into_a") != col("into_b"))
            .select(
                least("into_a", "into_b").alias("a"),
                greatest("into_a", "into_b").alias("b"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, n_iterations: int, damping: float
) -> DataFrame:
    """Run PageRank over the edges ``source, target, weight`` and return ``node, score``.

    Node IDs must be non-empty strings. Dangling nodes distribute their score evenly across all nodes.
    The base score shared by all nodes is stored in one extra row, `ALL_NODES_SENTINEL`, so each
    iteration is a plain join and sum with no global aggregation.
    """
    n_nodes = max(nodes.count(), 1)
    sentinel = lit(ALL_NODES_SENTINEL)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions = join_skewed(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    reset_prob = when(col("outflow").isNull(), 1.0).otherwise(1 - damping)
    resets = (
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .select("source", sentinel, reset_prob / n_nodes)
    )
    # The base score is part of every node's score, so it also propagates along every node's transitions.
    transitions = materialize(
        edge_transitions.union(resets)
        .withColumn("node", explode(array("source", sentinel)))
        .groupBy("node", "target")
        .agg(F.sum("share").alias("share"))
    )

    scores = nodes.limit(1).select(
        sentinel.alias("node"), lit(1 / n_nodes).alias("score")
    )
    for iteration in range(1, n_iterations + 1):
        contributions = join_skewed(transitions, scores, ["node"])
        scores = contributions.groupBy(col("target").alias("node")).agg(
            expr("sum(score * share) AS score")
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == n_iterations:
            scores = materialize(scores)

    base_score = scores.filter(col("node") == sentinel).agg(F.sum("score")).scalar()
    return (
        nodes.toDF("node")
        .join(scores, "node", "left")
        .withColumn("score", zeroifnull("score") + base_score)
    )
