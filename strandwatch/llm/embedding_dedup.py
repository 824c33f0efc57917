"""Find near-duplicate embeddings by searching a robust-pruned proximity graph built on overlapping shards."""

import logging
import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from strandwatch.llm.proximity_graph import (
    ShardGraph,
    fit_centroids,
    range_search,
    robust_prune,
    build_shard_graph,
)
from strandwatch.llm.steps import (
    Materializer,
    ceil_div,
    force_repartition,
    scratch_tables,
    materialize,
)
from strandwatch.llm.union_find import union_find
from strandwatch.operators.scaling import join_skewed

MAX_CENTROIDS = 256
# A cell that retains more than this fraction of its parent is one dense cluster, which k-means can't split.
DIVISIBLE_SHARE = 0.8
# The search runs in single precision with a slightly relaxed threshold, to route around gaps in the graph.
SEARCH_SLACK = 0.02
MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class GraphSettings:
    """Graph parameters. ``overlap`` is the number of clusters per vector, and ``sample`` bounds each k-means input."""

    shard_size: int = 2048
    overlap: int = 3
    degree: int = 16
    alpha: float = 1.2
    beam: int = 8
    sample: int = 8192

    def widened(self) -> "GraphSettings":
        return replace(
            self, overlap=self.overlap + 1, degree=2 * self.degree, beam=2 * self.beam
        )


def _unit_vectors(
    rows: pa.Table | pa.RecordBatch, dtype: type = np.float32
) -> np.ndarray:
    vectors = np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        len(rows), -1
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(dtype)


def _split_cells(
    cells: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Fit centroids on a sample of each cell, then assign every vector to its nearest few clusters."""
    passthrough_cols = ["cell", "size", "node", "embedding"]

    def fit_cell_centroids(sample: pa.Table) -> pa.Table:
        n_clusters = math.ceil(
            2 * settings.overlap * sample["size"][0].as_py() / settings.shard_size
        )
        centroids = fit_centroids(
            _unit_vectors(sample.sort_by("node")),
            min(n_clusters, MAX_CENTROIDS),
            threshold,
        )
        return sample.select(["cell", "n_parts"])[:1].append_column(
            "centres", [[centroids.tobytes()]]
        )

    def assign_clusters(rows: pa.Table, model: pa.Table) -> pa.Table:
        vectors = _unit_vectors(rows)
        centroids = np.frombuffer(model["centres"][0].as_py(), np.float32).reshape(
            -1, vectors.shape[1]
        )
        distances = np.sqrt(np.maximum(2 - 2 * vectors @ centroids.T, 0))
        nearest = distances.argsort(axis=1)[:, : settings.overlap]
        distances = np.take_along_axis(distances, nearest, 1)
        # By the triangle inequality, a near-duplicate's nearest centroid can't lie beyond this bound.
        row_idx, rank = np.nonzero(
            distances <= distances[:, :1] + 2 * math.sqrt(2 - 2 * threshold)
        )
        return (
            rows.select(passthrough_cols)
            .take(row_idx)
            .append_column("child", [nearest[row_idx, rank]])
        )

    cells = cells.withColumn("n_parts", ceil_div(col("size"), settings.sample))
    cells = cells.withColumn("part", pmod(xxhash64("cell", "node"), col("n_parts")))
    models = (
        cells.filter("part = 0")
        .groupBy("cell")
        .applyInArrow(fit_cell_centroids, "cell bigint, n_parts bigint, centres binary")
    )
    models = models.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    schema = cells.select(passthrough_cols).schema.add("child", "long")
    children = (
        cells.groupBy("cell", "part")
        .cogroup(models.groupBy("cell", "part"))
        .applyInArrow(assign_clusters, schema)
    )
    return children.selectExpr(
        "xxhash64(cell, child) AS cell", "size AS parent", "node", "embedding"
    )


def _assign_shards(
    nodes: DataFrame,
    threshold: float,
    settings: GraphSettings,
    checkpoint: Materializer,
) -> DataFrame:
    """Split cells until they fit in a shard, hash-partitioning into blocks any that clustering can't split.

    Returns ``cell, n_blocks, block, node, embedding``.
    """
    cells = nodes.select(
        col("kind").alias("cell"), lit(2**62).alias("parent"), "node", "embedding"
    )
    should_split = (col("size") > settings.shard_size) & (
        col("size") <= DIVISIBLE_SHARE * col("parent")
    )
    leaf_cells = []
    while True:
        cell_sizes = checkpoint(
            cells.groupBy("cell").agg(
                count("*").alias("size"), F.max("parent").alias("parent")
            )
        )
        cells_with_size = join_skewed(cells.drop("parent"), cell_sizes, ["cell"])
        leaf_cells.append(cells_with_size.filter(~should_split))
        if cell_sizes.filter(should_split).isEmpty():
            break
        cells = checkpoint(
            _split_cells(cells_with_size.filter(should_split), threshold, settings)
        )
    shards = reduce(DataFrame.union, leaf_cells).withColumn(
        "n_blocks", ceil_div(col("size"), settings.shard_size)
    )
    return shards.select(
        "cell", "n_blocks", pmod("node", "n_blocks").alias("block"), "node", "embedding"
    )


def _build_merged_graph(shards: DataFrame, settings: GraphSettings) -> DataFrame:
    """Build a graph per shard and merge each node's adjacency lists into ``node, neighbours, shards``."""

    def build_adjacency_lists(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        edges = robust_prune(_unit_vectors(shard), settings.degree, settings.alpha)
        neighbours = pa.array(
            [nodes[targets] for targets in edges], pa.list_(pa.int64())
        )
        return shard.drop_columns("embedding").append_column("neighbours", neighbours)

    schema = "cell bigint, n_blocks bigint, block bigint, node bigint, neighbours array<bigint>"
    adjacency_lists = (
        force_repartition(shards, "cell", "block")
        .groupBy("cell", "block")
        .applyInArrow(build_adjacency_lists, schema)
    )
    return adjacency_lists.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"),
        collect_list(struct("cell", "n_blocks", "block")).alias("shards"),
    )


def _build_block_graph(block: pa.Table) -> ShardGraph:
    """Return the subgraph of the merged graph induced by one block's nodes."""
    targets = (
        pc.index_in(pc.list_flatten(block["neighbours"]), block["node"])
        .fill_null(-1)
        .to_numpy()
    )
    sources = np.repeat(
        np.arange(len(block)), pc.list_value_length(block["neighbours"]).to_numpy()
    )
    return build_shard_graph(
        _unit_vectors(block), sources[targets >= 0], targets[targets >= 0]
    )


def _shares_earlier_cell(tile: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs that also share a cell with a lower ID, where their edge is counted instead."""
    cells = pc.list_flatten(tile["cells"]).to_numpy()
    row_idx = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["cells"]).to_numpy()
    )
    is_earlier = cells < tile["cell"][0].as_py()
    cell_ids, col_idx = np.unique(cells[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(cell_ids)), np.float32)
    membership[row_idx[is_earlier], col_idx] = 1
    return membership @ membership.T > 0


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if roots[start] == start else []
        while len(frontier):
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (roots != start)
            )
            roots[frontier] = start
    return roots


def _search_tiles(
    graph: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Search each tile of one or two blocks for near-duplicates.

    Returns ``node, root, n_links``: each node's component root and verified edge count per tile.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        adjacency, min_similarity = (
            np.zeros((len(tile), len(tile)), bool),
            threshold - SEARCH_SLACK,
        )
        n_low = np.count_nonzero(tile["block"].to_numpy() == tile["low"][0].as_py())
        if tile["low"][0] == tile["high"][0]:
            adjacency = range_search(
                _build_block_graph(tile), None, min_similarity, settings.beam
            )
        elif 0 < n_low < len(tile):
            low_graph = _build_block_graph(tile[:n_low])
            high_graph = _build_block_graph(tile[n_low:])
            adjacency[:n_low, n_low:] = range_search(
                high_graph, low_graph.vectors, min_similarity, settings.beam
            )
            adjacency[n_low:, :n_low] = range_search(
                low_graph, high_graph.vectors, min_similarity, settings.beam
            )
        adjacency = np.triu(adjacency | adjacency.T, 1) & ~_shares_earlier_cell(tile)
        vectors_f64 = _unit_vectors(tile, np.float64)
        candidates = np.flatnonzero(adjacency.any(axis=1))
        adjacency[candidates] &= vectors_f64[candidates] @ vectors_f64.T >= threshold
        adjacency = adjacency | adjacency.T

        nodes = tile["node"].to_numpy()
        n_copies = tile["copies"].to_numpy()
        n_links = np.array([n_copies[is_neighbour].sum() for is_neighbour in adjacency])
        return pa.table(
            {
                "node": nodes,
                "root": nodes[_find_component_roots(adjacency)],
                "n_links": n_links,
            }
        ).filter(n_links > 0)

    tiles = (
        graph.select("*", col("shards.cell").alias("cells"), inline("shards"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            "cell",
            "low",
            "high",
            "block",
            "node",
            "copies",
            "cells",
            "neighbours",
            "embedding",
        )
    )
    tile_key = ("cell", "low", "high")
    return (
        force_repartition(tiles, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(search_tile, "node bigint, root bigint, n_links bigint")
    )


def _estimate_recall(
    nodes: DataFrame, edge_counts: DataFrame, threshold: float, n_queries: int
) -> float:
    """Run a brute-force search for a sample of nodes and return the lower of per-edge and per-node recall."""
    sample = (
        nodes.orderBy("node")
        .limit(n_queries)
        .select("kind", "node", "embedding")
        .toArrow()
    )
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_true_edges(batches):
        queries = broadcast_sample.value
        for batch in batches:
            for kind in np.intersect1d(batch["kind"], queries["kind"]):
                kind_queries, candidates = (
                    side.filter(pc.equal(side["kind"], kind))
                    for side in (queries, batch)
                )
                vectors = _unit_vectors(candidates, np.float64)
                n_copies = candidates["copies"].to_numpy()
                for query_batch in kind_queries.combine_chunks().to_batches(256):
                    is_match = (
                        _unit_vectors(query_batch, np.float64) @ vectors.T >= threshold
                    )
                    is_match &= (
                        query_batch["node"].to_numpy()[:, None]
                        != candidates["node"].to_numpy()
                    )
                    yield pa.record_batch(
                        {"node": query_batch["node"], "n_true": is_match @ n_copies}
                    ).filter(is_match.any(axis=1))

    ground_truth = nodes.select("kind", "node", "copies", "embedding").mapInArrow(
        count_true_edges, "node bigint, n_true bigint"
    )
    comparison = (
        ground_truth.groupBy("node")
        .agg(F.sum("n_true").alias("n_true"))
        .join(edge_counts, "node", "left")
        .fillna(0)
    )
    return comparison.selectExpr(
        "coalesce(least(sum(n_links) / sum(n_true), avg(n_links / n_true)), 1)"
    ).first()[0]


def _assign_components(
    rows: DataFrame, nodes: DataFrame, edge_counts: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``vec_id, n_links, component_id``. ``n_links`` counts the edges found plus the row's exact duplicates."""
    node_roots = (
        nodes.select("node", "copies", "least_id")
        .join(roots, "node", "left")
        .join(edge_counts, "node", "left")
    )
    node_roots = node_roots.withColumn("root", coalesce("root", "node"))
    component_ids = node_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return join_skewed(
        rows.select("vec_id", "node"),
        join_skewed(node_roots, component_ids, ["root"]),
        ["node"],
        "left",
    ).select(
        "vec_id",
        zeroifnull(zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float,
    settings: GraphSettings = GraphSettings(),
    audit_queries: int = 2000,
    min_recall: float = 0.95,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept, audited_recall`` for each ``vec_id, embedding, label`` row.

    Vectors with the same label and dimension are linked if the search finds them and their double-precision
    cosine similarity is at least ``threshold``. The minimum ID in each connected component is its component ID,
    and that row is kept. Identical vectors are deduplicated by a 64-bit hash before the search. Pairs are never
    emitted: each task returns counts and a spanning forest. A dense cluster larger than a shard is searched
    over all pairs of blocks, which is quadratic in its size.

    Recall is measured by brute force on at most ``audit_queries`` vectors. If it is below ``min_recall``, the
    graph is rebuilt with more overlap and a wider beam, at most twice; the last measurement is reported.

    Unlabelled, null, empty and zero vectors, and those with non-finite values, are never linked. Duplicate
    rows are linked to each other. Null IDs are skipped when choosing a component ID. Other columns are ignored.
    """
    is_valid = expr(
        "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    rows = embeddings.select(
        col("vec_id").cast("long"),
        "embedding",
        xxhash64("label", array_size("embedding")).alias("kind"),
        when(is_valid, xxhash64("label", "embedding")).alias("node"),
    )
    with scratch_tables(embeddings.sparkSession) as checkpoint:
        grouped_by_node = rows.dropna(subset="node").groupBy("node", "kind")
        agg_exprs = (
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
        nodes = checkpoint(grouped_by_node.agg(*agg_exprs))
        for _ in range(MAX_ATTEMPTS):
            graph = _build_merged_graph(
                _assign_shards(nodes, threshold, settings, checkpoint), settings
            )
            matches = checkpoint(
                _search_tiles(graph.join(nodes, "node"), threshold, settings)
            )
            edge_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
            if (
                recall := _estimate_recall(nodes, edge_counts, threshold, audit_queries)
            ) >= min_recall:
                break
            logging.getLogger(__name__).warning(
                "recall is only %.3f with %s", recall, settings
            )
            settings = settings.widened()
        components = materialize(
            _assign_components(
                rows,
                nodes,
                edge_counts,
                union_find(matches.select("node", "root"), checkpoint),
            )
        )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return components.withColumns(
        {"kept": is_representative, "audited_recall": lit(float(recall))}
    )
