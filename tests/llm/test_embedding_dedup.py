import math

import numpy as np
from pyspark.sql.functions import lit

from strandwatch.llm.embedding_dedup import GraphSettings, find_near_duplicate_vectors
from strandwatch.llm.proximity_graph import (
    range_search,
    robust_prune,
    build_shard_graph,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import frame, connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def perturb_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    return normalize(
        cosine * vectors
        + math.sqrt(1 - cosine**2) * normalize(rng.normal(size=vectors.shape))
    )


def test_pruning_keeps_one_edge_in_each_direction():
    angles = np.array([0, 0.10, 0.11, 0.12, -0.3])
    assert robust_prune(
        np.column_stack([np.cos(angles), np.sin(angles)]), degree=4, alpha=1.2
    )[0].tolist() == [1, 4]


def test_range_search_from_medoids_finds_neighbours_of_unindexed_queries():
    rng = np.random.default_rng(1)
    vectors = normalize(rng.normal(size=(1500, 64))).astype(np.float32)
    edges = robust_prune(vectors, degree=16, alpha=1.2)
    graph = build_shard_graph(
        vectors,
        np.repeat(np.arange(1500), list(map(len, edges))),
        np.concatenate(edges),
    )
    matches = range_search(
        graph,
        perturb_vectors(vectors, 0.95, rng).astype(np.float32),
        floor=0.91,
        beam=8,
    )
    assert (
        max(map(len, edges)) == 16
        and matches.diagonal().mean() > 0.95
        and matches.sum() == matches.trace()
    )


def test_recall_against_brute_force_with_dense_cluster_larger_than_shard(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.normal(size=(700, 64)))
    near_duplicates = perturb_vectors(base_vectors[:300], 0.94, rng)
    dense_cluster = perturb_vectors(base_vectors[[699] * 500], 0.97, rng)
    vectors = np.vstack(
        [base_vectors, near_duplicates, dense_cluster, base_vectors[[5] * 20]]
    ).astype(np.float32)
    adjacency = (
        normalize(vectors.astype(float)) @ normalize(vectors.astype(float)).T >= 0.93
    )
    np.fill_diagonal(adjacency, False)
    components = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings = frame(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors)], SCHEMA
    )
    rows = (
        find_near_duplicate_vectors(embeddings, 0.93, GraphSettings(shard_size=256))
        .orderBy("vec_id")
        .collect()
    )
    degrees = np.array([row.n_links for row in rows])
    true_degrees = adjacency.sum(axis=1)
    recall = min(
        degrees.sum() / true_degrees.sum(),
        np.mean(degrees[true_degrees > 0] / true_degrees[true_degrees > 0]),
    )
    assert (
        (degrees <= true_degrees).all()
        and recall >= 0.95
        and abs(rows[0].audited_recall - recall) < 0.01
    )
    assert all(components[row.component_id] == components[row.vec_id] for row in rows)
    assert np.mean([row.component_id == components[row.vec_id] for row in rows]) > 0.98


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2]
    singletons += [
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
    ]
    rows = [(n, *row) for n, row in enumerate(singletons, 10)]
    near_duplicates = [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (1, [3e38, 1e37], 1),
        (None, [1e-40, 0.0], 1),
    ]
    result = find_near_duplicate_vectors(
        frame(spark, rows + near_duplicates, SCHEMA).withColumn("node", lit(0)), 0.93
    )
    expected = [(n, 0, n, True) for n, _, _ in rows] + [
        (n, 3, 1, n == 1) for n, _, _ in near_duplicates
    ]
    assert_rows_equal(result.drop("audited_recall"), expected)
