from collections import defaultdict

import pytest

from streamtally.operators.graphs import connected_components, page_rank
from tests.support import create_df, compute_reference_page_rank

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_handles_hub_dangling_and_unreachable_nodes(spark, iterations):
    edges = [(0, n, n % 3 + 1) for n in range(1, 300)]
    edges += [(n, n // 2, 1) for n in range(1, 100)] + [(-5, 0, 2)]
    scores = dict(page_rank(create_df(spark, edges, EDGE_SCHEMA), iterations).collect())
    assert scores == pytest.approx(
        compute_reference_page_rank(edges, iterations), rel=1e-10
    )


def test_connected_components_finds_long_chain_star_and_pair(spark):
    chain, star = range(200), range(1000, 1300)
    edges = (
        [(n + 1, n, 1) for n in chain[:-1]]
        + [(1000, n, 1) for n in star]
        + [(-1, -2, 1)] * 2
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, edges, EDGE_SCHEMA)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        list(chain),
        list(star),
    ]


def test_empty_graph_returns_empty_result(spark):
    assert page_rank(create_df(spark, [], EDGE_SCHEMA), 2).isEmpty()
    assert connected_components(create_df(spark, [], EDGE_SCHEMA)).isEmpty()
