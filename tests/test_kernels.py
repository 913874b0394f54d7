"""Property-based tests of the task-local kernels against brute force on small graphs."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.graph.kernels import local_roots, upward_cliques
from tests import brute_force
from tests.networks import make_bidirectional_links

thorough_settings = settings(max_examples=200, deadline=None, database=None)


def _graph_strategy(max_user_id: int):
    edge_strategy = st.lists(
        st.integers(-2, max_user_id), min_size=2, max_size=2, unique=True
    )
    return st.lists(edge_strategy, min_size=1, max_size=60).map(
        lambda edges: brute_force.build_friend_graph(make_bidirectional_links(edges))
    )


@thorough_settings
@given(st.lists(_graph_strategy(30), min_size=1, max_size=3))
def test_local_roots_assigns_lowest_ranked_root_within_each_scope(graphs):
    edges = [
        {"scope": scope, "one": a, "other": b, "one_rank": -a, "other_rank": -b}
        for scope, graph in enumerate(graphs)
        for a, b in brute_force.list_edges(graph)
    ]
    actual = pa.Table.from_batches(
        local_roots([pa.RecordBatch.from_pylist(edges)])
    ).to_pylist()
    assert sorted((row["scope"], row["node"], row["root"]) for row in actual) == sorted(
        (scope, node, max(component))
        for scope, graph in enumerate(graphs)
        for component in brute_force.find_components(graph)
        for node in component
    )


@thorough_settings
@given(_graph_strategy(5), st.integers(2, 4))
def test_upward_cliques_finds_each_maximal_clique_once(graph, min_size):
    adjacency_rows = []
    for mid in sorted(graph):
        is_dense = mid % 2 == 0
        exceptions = [
            node for node in graph if node > mid and (node in graph[mid]) != is_dense
        ]
        adjacency_rows.append(
            {"low": 0, "mid": mid, "dense": is_dense, "exceptions": exceptions}
        )
    actual = pa.Table.from_batches(
        upward_cliques(
            [pa.RecordBatch.from_pylist([row]) for row in adjacency_rows], min_size
        )
    )
    expected = [
        list(clique)
        for clique in brute_force.find_maximal_cliques(graph)
        if len(clique) >= min_size
    ]
    assert sorted(actual["others"].to_pylist()) == sorted(expected)
