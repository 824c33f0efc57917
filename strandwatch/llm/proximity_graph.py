"""Per-shard construction and search of a flat proximity graph over unit vectors (Subramanya et al., 2019)."""

from typing import NamedTuple

import numpy as np

# A node's edge candidates are its nearest neighbours, plus random nodes that provide long-range edges.
NEAR_PER_EDGE, RANDOM_CANDIDATES = 2, 16
N_MEDOIDS = 8
KMEANS_ITERATIONS = 6
QUERY_BATCH_SIZE = 64


def fit_centroids(
    vectors: np.ndarray, n_centroids: int, merge_threshold: float
) -> np.ndarray:
    """Fit centroids with spherical k-means.

    Centroids with a similarity of at least ``merge_threshold`` are deduplicated to avoid splitting a tight cluster.
    """
    centroids = vectors[
        np.random.default_rng(0).permutation(len(vectors))[:n_centroids]
    ]
    for _ in range(KMEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = (nearest == np.arange(len(centroids))[:, None]).astype(
            vectors.dtype
        ) @ vectors + 1e-6 * centroids
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids[
        ~np.triu(centroids @ centroids.T >= merge_threshold, 1).any(axis=0)
    ]


def robust_prune(vectors: np.ndarray, degree: int, alpha: float) -> list[np.ndarray]:
    """Select at most ``degree`` neighbours for each node.

    A candidate is pruned if it is ``alpha`` times closer to an already selected neighbour than to the node.
    The first pass uses a factor of 1, so edges cover diverse directions before nearby candidates use up the degree.
    """
    n = len(vectors)
    distances = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0))
    n_nearest = min(NEAR_PER_EDGE * degree + 1, n)
    nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
    candidates = np.hstack(
        [nearest, np.random.default_rng(0).integers(n, size=(n, RANDOM_CANDIDATES))]
    )
    candidates = np.take_along_axis(
        candidates, np.take_along_axis(distances, candidates, 1).argsort(axis=1), 1
    )
    node_dist = np.take_along_axis(distances, candidates, 1)
    selected_dist = np.where(candidates == np.arange(n)[:, None], 0, np.inf)
    selected = np.zeros(candidates.shape, bool)
    n_selected = np.zeros(n, int)
    for factor in (1.0, alpha):
        for rank in range(candidates.shape[1]):
            accept = (
                ~selected[:, rank]
                & (n_selected < degree)
                & (factor * selected_dist[:, rank] > node_dist[:, rank])
            )
            selected[:, rank] |= accept
            n_selected += accept
            to_update = candidates[accept]
            selected_dist[accept] = np.minimum(
                selected_dist[accept], distances[to_update[:, [rank]], to_update]
            )
    return [row[mask] for row, mask in zip(candidates, selected)]


class ShardGraph(NamedTuple):
    vectors: np.ndarray
    adjacent: np.ndarray
    medoids: np.ndarray


def build_shard_graph(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> ShardGraph:
    """Build an undirected graph with a few cluster medoids as search entry points."""
    adjacency = np.zeros((len(vectors), len(vectors)), bool)
    adjacency[sources, targets] = adjacency[targets, sources] = True
    return ShardGraph(
        vectors,
        adjacency,
        (fit_centroids(vectors, N_MEDOIDS, 1.0) @ vectors.T).argmax(axis=1),
    )


def _search(
    graph: ShardGraph,
    queries: np.ndarray,
    node_ids: np.ndarray | None,
    floor: float,
    beam: int,
) -> np.ndarray:
    visited = np.zeros((len(queries), len(graph.vectors)), bool)
    pending_scores = np.full(visited.shape, -np.inf, np.float32)
    in_range = np.zeros_like(visited)

    def visit(query_indices: np.ndarray, node_mask: np.ndarray) -> None:
        rows, nodes = np.divmod(
            np.flatnonzero(node_mask & ~visited[query_indices]), visited.shape[1]
        )
        rows = query_indices[rows]
        scores = np.einsum("ij,ij->i", queries[rows], graph.vectors[nodes])
        visited[rows, nodes], pending_scores[rows, nodes], in_range[rows, nodes] = (
            True,
            scores,
            scores >= floor,
        )

    all_queries = active = np.arange(len(queries))
    beam_scores = np.full((len(queries), beam), -np.inf, np.float32)
    visit(active, np.isin(np.arange(visited.shape[1]), graph.medoids))
    while len(active):
        nodes, worst_slots = pending_scores[active].argmax(axis=1), beam_scores[
            active
        ].argmin(axis=1)
        improves = pending_scores[active, nodes] > beam_scores[active, worst_slots]
        active, nodes, worst_slots = (
            active[improves],
            nodes[improves],
            worst_slots[improves],
        )
        beam_scores[active, worst_slots], pending_scores[active, nodes] = (
            pending_scores[active, nodes],
            -np.inf,
        )
        visit(active, graph.adjacent[nodes])

    if node_ids is not None:
        visit(all_queries, graph.adjacent[node_ids])
    while (frontier := pending_scores >= floor).any():
        pending_scores[frontier] = -np.inf
        active, nodes = np.flatnonzero(frontier.any(axis=1)), np.flatnonzero(
            frontier.any(axis=0)
        )
        visit(
            active,
            frontier[active][:, nodes].astype(np.float32)
            @ graph.adjacent[nodes].astype(np.float32)
            > 0,
        )
    return in_range


def range_search(
    graph: ShardGraph, queries: np.ndarray | None, floor: float, beam: int
) -> np.ndarray:
    """Return a query-by-node mask of the nodes found with a similarity of at least ``floor``.

    A greedy beam search starts at the medoids and runs until its ``beam`` best nodes are expanded. Every node
    found within range is then expanded as well, with no limit on their number. If ``queries`` is None, the
    graph's own nodes are the queries, and each also visits its direct neighbours.
    """
    vectors = graph.vectors if queries is None else queries
    batches = np.array_split(
        np.arange(len(vectors)), -(-len(vectors) // QUERY_BATCH_SIZE)
    )
    return np.vstack(
        [
            _search(graph, vectors[idx], idx if queries is None else None, floor, beam)
            for idx in batches
        ]
    )
