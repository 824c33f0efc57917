import random

from strandwatch.llm.steps import scratch_tables
from strandwatch.llm.union_find import union_find
from tests.comparing import assert_rows_equal
from tests.llm.corpus import frame, connected_components


def test_converges_in_few_passes_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *((node, node + 1) for node in range(-50, 50)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, node) for node in range(2000, 2300)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)),
        *[(5000, 5000), (1, 0), (0, 1)],
    ]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    with scratch_tables(spark) as materialize:
        edges_df = frame(spark, [*edges, (None, 3)], "a bigint, b bigint")
        passes = []
        roots = union_find(edges_df, lambda df: passes.append(1) or materialize(df))
        assert_rows_equal(
            roots, [(node, root) for node, root in expected.items() if node != root]
        )
    assert len(passes) < 16
