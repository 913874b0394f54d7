import random
from itertools import combinations

from kithgraph.graph import cohesion
from kithgraph.graph.twins import TwinGroups
from kithgraph.operators.network import Network
from kithgraph.settings import POPULAR_FRIEND_COUNT
from tests.helpers import collect_by_key, make_df, session_settings
from tests.networks import make_bidirectional_links


def create_network(spark, edges) -> Network:
    return Network(make_df(spark, "friend_links", make_bidirectional_links(edges)))


def reference_groups(edges) -> dict:
    graph = {}
    for user, friend in make_bidirectional_links(edges):
        graph.setdefault(user, set()).add(friend)
    cliques = {frozenset()}
    for user, friends in graph.items():
        candidates = cliques | {clique & friends | {user} for clique in cliques}
        cliques = {
            clique
            for clique in candidates
            if not any(clique < other for other in candidates)
        }
    return {
        ",".join(map(str, sorted(clique))): len(clique)
        for clique in cliques
        if len(clique) >= 5
    }


def test_overlapping_cliques_with_external_neighbours_match_brute_force(
    spark, both_sizes
):
    rng = random.Random(4)
    ids = iter(rng.sample(range(1000), 1000))
    cliques = [
        [next(ids) for _ in range(size)] for size in (1, 2, 4, 5, 6, 7, 9, 12, 14, 6)
    ]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    for clique_a, clique_b in combinations(cliques[:8], 2):
        edges += (
            [(a, b) for a in clique_a for b in clique_b] if rng.random() < 0.45 else []
        )
    # Link external users to a clique's representative twins, only its redundant twins, all members or a random subset.
    for clique in cliques:
        for neighbours in (
            sorted(clique)[:5],
            sorted(clique)[5:],
            clique,
            rng.sample(clique, min(4, len(clique))),
        ):
            external_user = next(ids)
            edges += [(external_user, member) for member in neighbours]
    edges += [(member, next(ids)) for member in cliques[-1] for _ in range(8)]

    with session_settings(spark, {POPULAR_FRIEND_COUNT.key: 10}):
        network = create_network(spark, edges)
        assert TwinGroups(network, keep=5).users().filter("spare").count() > 20
        assert collect_by_key(
            cohesion.find_maximal_cliques(network)
        ) == reference_groups(edges)


def test_clique_reduces_to_five_representatives_despite_low_degree_neighbours(spark):
    network = create_network(
        spark,
        [
            *combinations(range(300), 2),
            *((user, 1000 + user // 2) for user in range(300)),
        ],
    )
    assert (
        cohesion._build_neighbourhood_edges(
            cohesion._build_oriented_adjacency(network, TwinGroups(network, keep=5)), 5
        ).count()
        == 4
    )
    assert collect_by_key(cohesion.find_maximal_cliques(network)) == {
        ",".join(map(str, range(300))): 300
    }


def test_cliques_without_twins_are_not_reduced(spark):
    edges = [
        *combinations(range(60), 2),
        *combinations(range(60, 120), 2),
        *((user, 60 + user) for user in range(60)),
    ]
    network = create_network(spark, edges)
    assert TwinGroups(network, keep=5).users().filter("spare").isEmpty()
    expected = {",".join(map(str, range(start, start + 60))): 60 for start in (0, 60)}
    assert collect_by_key(cohesion.find_maximal_cliques(network)) == expected
