"""Check the whole-network graph algorithms against brute-force implementations."""

from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from kithgraph.graph import components, estimates
from kithgraph.operators.triangles import OrientedAdjacency
from kithgraph.queries import network
from tests import brute_force
from tests.helpers import (
    collect_by_key,
    make_df,
    collect_row_counts,
    read_table_rows,
    write_tables,
)
from tests.networks import make_bidirectional_links, generate_varied_links

LINKS = generate_varied_links()
GRAPH = brute_force.build_friend_graph(LINKS)
DISTANCES = {user: brute_force.compute_distances(GRAPH, user) for user in GRAPH}
TRIANGLE_COUNT = (
    sum(len(GRAPH[a] & GRAPH[b]) for a, b in brute_force.list_edges(GRAPH)) // 3
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    reviews = [
        (1, 100, True),
        (2, 100, False),
        (3, 100, None),
        (4, 101, False),
        (5, 101, True),
    ]
    reviews += [(6, 700, False), (7, 903, False), (8, None, False)]
    return write_tables(
        tmp_path_factory.mktemp("graph"), friend_links=LINKS, account_reviews=reviews
    )


def test_connected_components(spark, data_dir, both_sizes):
    expected = {
        user: (min(component), len(component))
        for component in brute_force.find_components(GRAPH)
        for user in component
    }
    assert collect_by_key(network.friend_components(spark, data_dir)) == expected


def test_connected_components_of_long_chain_across_partitions(spark, any_size):
    chain_df = make_df(
        spark, "user_a bigint, user_b bigint", pairwise(range(5, 2005))
    ).repartition(6)
    assert collect_by_key(components.find_friend_components(chain_df)) == dict.fromkeys(
        range(5, 2005), (5, 2000)
    )


def test_ego_circles(spark, data_dir, any_size):
    expected = Counter(
        (user, min(circle), len(circle))
        for user in GRAPH
        for circle in brute_force.find_components(brute_force.among(GRAPH, GRAPH[user]))
    )
    assert collect_row_counts(network.ego_circles(spark, data_dir)) == expected


def test_degrees_of_separation(spark, data_dir, both_sizes):
    hops = DISTANCES[min(GRAPH, key=lambda user: (-len(GRAPH[user]), user))]
    expected = {
        user: (
            hops.get(user),
            min(
                (f for f in GRAPH[user] if user in hops and hops[f] < hops[user]),
                default=None,
            ),
        )
        for user in GRAPH
    }
    assert collect_by_key(network.degrees_of_separation(spark, data_dir)) == expected


def test_pagerank(spark, data_dir, both_sizes):
    """The links contain a directed cycle, on which over-relaxation diverges and must be disabled."""
    scores = collect_by_key(network.influence_rank(spark, data_dir))
    assert scores == pytest.approx(brute_force.compute_page_rank(LINKS), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_trust_rank(spark, data_dir, both_sizes):
    assert collect_by_key(network.trust_rank(spark, data_dir)) == pytest.approx(
        brute_force.trust(GRAPH, {100, 700})
    )


def test_core_numbers(spark, data_dir, both_sizes):
    expected = {
        user: (len(GRAPH[user]), core)
        for user, core in brute_force.compute_core_numbers(GRAPH).items()
    }
    assert collect_by_key(network.core_numbers(spark, data_dir)) == expected


def test_truss_edges(spark, data_dir, any_size):
    assert collect_row_counts(network.cohesive_friendships(spark, data_dir)) == Counter(
        brute_force.compute_truss(GRAPH, 3)
    )


def test_maximal_cliques(spark, data_dir, both_sizes):
    cliques = [
        clique for clique in brute_force.find_maximal_cliques(GRAPH) if len(clique) >= 5
    ]
    expected = Counter((",".join(map(str, clique)), len(clique)) for clique in cliques)
    assert (
        collect_row_counts(network.maximal_friend_groups(spark, data_dir)) == expected
    )


def test_maximal_cliques_of_large_nearly_complete_graph(spark, tmp_path):
    missing_edges = {(3, 500), (10, 11), (700, 799)}
    links = make_bidirectional_links(
        pair for pair in combinations(range(800), 2) if pair not in missing_edges
    )
    expected = [
        ",".join(str(user) for user in range(800) if user not in excluded)
        for excluded in product(*missing_edges)
    ]
    actual = collect_by_key(
        network.maximal_friend_groups(spark, write_tables(tmp_path, friend_links=links))
    )
    assert actual == dict.fromkeys(expected, 797)


def test_label_communities(spark, data_dir, both_sizes):
    labels = brute_force.propagate_labels(GRAPH)
    sizes = Counter(labels.values())
    assert collect_by_key(network.label_communities(spark, data_dir)) == {
        u: (labels[u], sizes[labels[u]]) for u in GRAPH
    }


def test_modularity_communities(spark, data_dir, any_size):
    labels = collect_by_key(network.modularity_communities(spark, data_dir))
    assert labels.keys() == GRAPH.keys()
    for label in set(labels.values()):
        members = {user for user in GRAPH if labels[user] == label}
        assert label == min(members)
        assert len(brute_force.find_components(brute_force.among(GRAPH, members))) == 1
    modularity = brute_force.compute_modularity(GRAPH, labels)
    assert modularity > brute_force.compute_modularity(
        GRAPH, brute_force.propagate_labels(GRAPH)
    )
    for label_a, label_b in combinations(set(labels.values()), 2):
        merged_labels = {
            user: label_a if label == label_b else label
            for user, label in labels.items()
        }
        assert (
            brute_force.compute_modularity(GRAPH, merged_labels) <= modularity + 0.001
        )


def test_triangle_count_is_exact_with_few_triangles(spark, data_dir, any_size):
    assert list(collect_row_counts(network.approx_triangle_count(spark, data_dir))) == [
        (len(brute_force.list_edges(GRAPH)), TRIANGLE_COUNT)
    ]


def test_sampled_triangle_count_is_within_tolerance(spark):
    adjacency = OrientedAdjacency(
        make_df(
            spark,
            "friend_links",
            LINKS + make_bidirectional_links(combinations(range(2000, 2120), 2)),
        )
    )
    exact_count = TRIANGLE_COUNT + 120 * 119 * 118 // 6
    estimate = (
        estimates.estimate_triangle_count(adjacency, relative_error=0.05)
        .first()
        .triangle_estimate
    )
    assert estimate != exact_count
    assert estimate == pytest.approx(exact_count, rel=0.05)


def test_two_hop_reach(spark, data_dir, both_sizes):
    expected = {
        user: (
            len(GRAPH[user]),
            pytest.approx(
                sum(0 < hops <= 2 for hops in DISTANCES[user].values()), rel=0.1
            ),
        )
        for user in GRAPH
    }
    assert collect_by_key(network.approx_two_hop_reach(spark, data_dir)) == expected


def test_distance_profile(spark, data_dir, any_size):
    ordered_pair_counts = Counter(
        hops for distances in DISTANCES.values() for hops in distances.values()
    )
    expected = {
        limit: sum(ordered_pair_counts[hops] for hops in range(1, limit + 1)) / 2
        for limit in range(1, 7)
    }
    assert collect_by_key(
        network.approx_distance_profile(spark, data_dir)
    ) == pytest.approx(expected, rel=0.1)


def test_tie_strength(spark, tmp_path, any_size):
    hub_links = make_bidirectional_links(
        (hub, follower)
        for hub in range(3)
        for follower in range(3000 + 200 * hub, 4000)
    )
    graph = brute_force.build_friend_graph(LINKS + hub_links)
    result = collect_row_counts(
        network.approx_tie_strength(
            spark, write_tables(tmp_path, friend_links=LINKS + hub_links)
        )
    )
    assert sorted(row[:2] for row in result) == sorted(brute_force.list_edges(graph))
    errors = [
        abs(jaccard - len(graph[a] & graph[b]) / len(graph[a] | graph[b]))
        for a, b, jaccard in result
    ]
    assert max(errors) < 0.1
    assert np.mean(errors) < 0.01


def test_most_listed_ignores_duplicates_and_row_order(spark):
    links = LINKS + [
        (follower, hub)
        for hub in range(3)
        for follower in range(3000, 6000 + 3000 * hub)
    ]
    in_degrees = Counter(friend for _, friend in brute_force.clean_link_set(links))
    top = collect_by_key(
        estimates.estimate_most_listed(make_df(spark, "friend_links", links))
    )
    assert len(top) == 100
    assert top == pytest.approx({user: in_degrees[user] for user in top}, rel=0.05)
    assert max(in_degrees[user] for user in in_degrees.keys() - top.keys()) <= min(
        in_degrees[user] for user in top
    )
    assert (
        collect_by_key(
            estimates.estimate_most_listed(
                make_df(spark, "friend_links", links[::-1] * 2).coalesce(1)
            )
        )
        == top
    )


def test_closeness(spark, data_dir, both_sizes):
    expected = {
        user: sum(1 / hops for hops in DISTANCES[user].values() if hops)
        for user in GRAPH
    }
    assert collect_by_key(network.approx_closeness(spark, data_dir)) == pytest.approx(
        expected, rel=0.05
    )


def test_betweenness_has_correct_scale_and_finds_top_users(
    spark, sample_root, any_size
):
    data_dir = str(sample_root / "sf0.001")
    exact = brute_force.betweenness(
        brute_force.build_friend_graph(read_table_rows(data_dir, "friend_links"))
    )
    estimated = collect_by_key(
        network.approx_betweenness(spark, data_dir).drop("standard_error")
    )
    assert sum(estimated.values()) == pytest.approx(sum(exact.values()), rel=0.1)
    assert np.median(
        [estimated[user] / exact[user] for user in exact if exact[user]]
    ) == pytest.approx(1, abs=0.1)
    estimated_top, exact_top = (
        set(sorted(scores, key=scores.get)[-100:]) for scores in (estimated, exact)
    )
    assert len(estimated_top & exact_top) >= 90


def test_betweenness_has_90_percent_top_k_recall_with_small_source_sample(
    spark, sample_root
):
    assert brute_force.compute_betweenness_by_source(GRAPH) == pytest.approx(
        brute_force.betweenness(GRAPH)
    )
    data_dir = str(sample_root / "sf0.01")
    exact = brute_force.compute_betweenness_by_source(
        brute_force.build_friend_graph(read_table_rows(data_dir, "friend_links"))
    )
    estimated = collect_by_key(network.approx_betweenness(spark, data_dir))
    for top_k in (50, 100):
        estimated_top, exact_top = (
            set(sorted(scores, key=scores.get)[-top_k:])
            for scores in (estimated, exact)
        )
        assert len(estimated_top & exact_top) >= 0.9 * top_k
    assert (
        0.01
        < np.mean([estimated[user][1] / estimated[user][0] for user in estimated_top])
        < 0.06
    )
    assert (
        np.mean([abs(estimated[user][0] / exact[user] - 1) for user in exact_top])
        < 0.06
    )


@pytest.mark.thorough
@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (network.friend_components, []),
        (network.ego_circles, []),
        (network.degrees_of_separation, []),
        (network.influence_rank, []),
        (network.trust_rank, []),
        (network.core_numbers, []),
        (network.cohesive_friendships, []),
        (network.maximal_friend_groups, []),
        (network.label_communities, []),
        (network.modularity_communities, []),
        (network.approx_triangle_count, [(0, 0)]),
        (network.approx_two_hop_reach, []),
        (network.approx_tie_strength, []),
        (network.approx_distance_profile, [(hops, 0) for hops in range(1, 7)]),
        (network.approx_most_listed, []),
        (network.approx_closeness, []),
        (network.approx_betweenness, []),
    ],
)
def test_handles_empty_tables(spark, empty_dir, query, expected):
    assert collect_row_counts(query(spark, empty_dir)) == Counter(expected)
