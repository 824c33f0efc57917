"""Compare alert cascades and root-cause ranks with brute-force results computed from individual alerts."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from strandwatch.operators.graphs import connected_components
from strandwatch.plans.logs import analysis
from tests.comparing import assert_rows_equal, fetch_sql_rows

ALERTS_SQL = "-- with: alerts\nSELECT ts, host, severity, message FROM alerts"


def extract_mentions(host: str, message: str) -> set[str]:
    return set(re.findall("[A-Za-z0-9-]+", message)) - {host}


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a not in component_by_node.get(b, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_cascades_match_brute_force_pairwise_linking(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    alerts = fetch_sql_rows(ALERTS_SQL, data_dir)

    def is_linked(a: int, b: int) -> bool:
        (time, host, _, message), (other_time, other_host, *_) = alerts[a], alerts[b]
        in_window = 0 <= (time - other_time).total_seconds() <= 120
        return in_window and (
            host == other_host or other_host in extract_mentions(host, message)
        )

    expected = []
    for members in components(
        pair for pair in product(range(len(alerts)), repeat=2) if is_linked(*pair)
    ):
        times, hosts, severities, _ = zip(*sorted(alerts[member] for member in members))
        if len(set(hosts)) > 1:
            expected.append(
                (
                    hosts[0],
                    times[0],
                    times[-1],
                    len(members),
                    len(set(hosts)),
                    min(severities),
                )
            )
    assert expected
    assert_rows_equal(analysis.alert_cascades(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_failure_source_ranks_match_reference_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    alerts = fetch_sql_rows(ALERTS_SQL, data_dir)
    hosts = {alert[1] for alert in alerts}
    edges = defaultdict(Counter)
    for _, host, _, message in alerts:
        edges[host].update(extract_mentions(host, message) & hosts)

    scores = dict.fromkeys(hosts, 1 / len(hosts))
    for _ in range(20):
        next_scores = dict.fromkeys(hosts, 0.15 / len(hosts))
        for host in hosts:
            targets = edges[host] or Counter(hosts)
            for target, weight in targets.items():
                next_scores[target] += 0.85 * scores[host] * weight / targets.total()
        scores = next_scores
    expected = [
        (host, sum(targets[host] for targets in edges.values()), scores[host])
        for host in hosts
    ]
    assert_rows_equal(analysis.failure_source_rank(spark, data_dir), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(150)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == components(edges)
