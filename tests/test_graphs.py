import random
from collections import defaultdict

import pytest

from gatehouse.operators import graphs
from gatehouse.sources.local import create_local_dataframe
from tests.support import assert_rows_equal

rng = random.Random(5)
shuffled = rng.sample(range(130), 130)

GRAPHS = {
    "empty": [],
    "only a loop": [(1, 1)],
    "long chain": list(zip(shuffled, shuffled[1:])),
    "circle with repeats": [(n, (n + 1) % 9) for n in range(9)] * 2,
    "hub in both directions": [edge for n in range(1, 80) for edge in ((0, n), (n, 0))],
    "random": [(rng.randrange(90), rng.randrange(90)) for _ in range(100)],
}


def reference_bfs(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    for start in list(adjacency):
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := {node for parent in frontier for node in adjacency[parent]}
            - visited
        ):
            hops += 1
            visited |= frontier
            yield from ((start, node, hops) for node in frontier)


@pytest.fixture
def passes(monkeypatch):
    """Record every DataFrame that a graph operator materializes."""
    materialized_dfs = []
    original_materialize = graphs.materialize

    def materialize_and_record(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_and_record)
    return materialized_dfs


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_shortest_path_lengths_match_bfs(spark, passes, edges):
    result_df = graphs.shortest_path_lengths(
        create_local_dataframe(spark, edges, "source int, target int")
    )
    assert_rows_equal(result_df, reference_bfs(edges))
    assert len(passes) <= 10


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_bfs(spark, passes, edges):
    roots = {}
    for node, reachable_node, _ in reference_bfs(
        edges + [edge[::-1] for edge in edges]
    ):
        roots[node] = min(roots.get(node, node), reachable_node)
    result_df = graphs.connected_components(
        create_local_dataframe(spark, edges, "source int, target int")
    )
    assert_rows_equal(result_df, roots.items())
    assert len(passes) <= 10


def test_shortest_paths_through_high_degree_node(spark):
    edges = [edge for n in range(1, 1201) for edge in ((n, 0), (0, -n))]
    result_df = graphs.shortest_path_lengths(
        create_local_dataframe(spark, edges, "source int, target int")
    )
    assert_rows_equal(result_df.groupBy("hops").count(), [(1, 2400), (2, 1200**2)])
