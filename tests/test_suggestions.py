"""Check that the mutual-friend search is exact on every code path and scales with the number of queried users."""

import random
from collections import Counter

import pytest

from kithgraph import settings
from kithgraph.operators import matching, overlaps
from kithgraph.operators.network import Network
from kithgraph.plans import scratch
from kithgraph.views.suggestions import Suggestions
from tests import brute_force
from tests.helpers import make_df, collect_row_counts, session_settings
from tests.networks import timestamp_at, make_bidirectional_links, generate_varied_links


def _generate_random_hub_links(
    num_hubs: int, hubs_per_follower: int, num_followers: int
) -> list[tuple[int, int]]:
    rng = random.Random(num_followers)
    return make_bidirectional_links(
        (hub, follower)
        for follower in range(1000, 1000 + num_followers)
        for hub in rng.sample(range(num_hubs), hubs_per_follower)
    )


@pytest.fixture
def table_sizes(monkeypatch) -> list[int]:
    """Record the input and output row counts of every step that generates user pairs."""
    row_counts = []

    def track_row_counts(func):
        def wrapper(*args):
            result = func(*args)
            row_counts.extend(
                value.count()
                for value in (*args, result)
                if hasattr(value, "sparkSession")
            )
            return result

        return wrapper

    for module, name in (
        (matching, "join_in_tiles"),
        (matching, "best_overlaps"),
        (overlaps, "visit_blocks"),
    ):
        monkeypatch.setattr(module, name, track_row_counts(getattr(module, name)))
    return row_counts


def test_splitting_sweeping_and_pruning_preserve_top_overlaps(spark, monkeypatch):
    rng = random.Random(0)
    sample_specs = [
        (range(9), 4),
        (range(9), 4),
        (range(20, 40), 12),
        (range(200), 5),
        (range(3), 3),
        (range(4), 1),
    ]
    item_sets = {
        user: sorted(rng.sample(*rng.choice(sample_specs)), reverse=True)
        for user in rng.sample(range(10**6), 900)
    }
    top_k_by_user = {
        user: rng.choice([1, 3, 3, 7, 60]) for user in list(item_sets)[::2]
    }
    operation_counts = Counter()
    original_measure = overlaps.measure

    def measure_spy(df, **metrics):
        result_df, observed = original_measure(df, **metrics)
        operation_counts.update(name for name in observed if observed[name])
        return result_df, observed

    monkeypatch.setattr(overlaps, "measure", measure_spy)
    item_sets_df = make_df(
        spark, "user_id bigint, items array<bigint>", item_sets.items()
    )
    query_users_df = make_df(
        spark, "user_id bigint, need bigint", top_k_by_user.items()
    )
    with session_settings(
        spark, {settings.SET_BLOCK_SIZE.key: 24, settings.PROBES_PER_TILE.key: 100}
    ):
        rows = collect_row_counts(
            overlaps.best_overlaps(item_sets_df, 900, query_users_df, 2)
        )
    assert operation_counts["split"] > 1 and operation_counts["sweep"] > 1

    for user, top_k in top_k_by_user.items():
        exact = {
            candidate: len(set(item_sets[user]) & set(item_sets[candidate]))
            for candidate in item_sets
        }
        actual = {
            candidate: overlap
            for query_user, candidate, overlap in sorted(
                row for row in rows if row[0] == user
            )
        }
        exact_top = sorted(
            (candidate for candidate in exact if exact[candidate] >= 2),
            key=lambda candidate: (-exact[candidate], candidate),
        )[:top_k]
        assert all(
            actual.get(candidate) == exact[candidate] for candidate in exact_top
        ) and all(actual[c] <= exact[c] for c in actual)


def test_suggestions_for_random_hub_followers_are_exact_across_blocks(spark):
    links = _generate_random_hub_links(30, 8, 1000) + make_bidirectional_links(
        (1000 + n % 50, 1050 + n) for n in range(900)
    )
    with session_settings(spark, {settings.SET_BLOCK_SIZE.key: 128}):
        actual = collect_row_counts(
            matching.suggest_friends(Network(make_df(spark, "friend_links", links)))
        )
    assert actual == Counter(
        brute_force.compute_suggestions(brute_force.build_friend_graph(links))
    )


@pytest.mark.parametrize(
    ("hubs", "followed", "block"), [(30, 8, 16_384), (60, 20, 16_384), (30, 8, 1024)]
)
def test_largest_table_scales_linearly_with_random_hub_followers(
    spark, table_sizes, hubs, followed, block
):
    max_row_counts = []
    for num_followers in (2000, 4000):
        with session_settings(spark, {settings.SET_BLOCK_SIZE.key: block}):
            matching.suggest_friends(
                Network(
                    make_df(
                        spark,
                        "friend_links",
                        _generate_random_hub_links(hubs, followed, num_followers),
                    )
                )
            )
        max_row_counts.append(max(table_sizes))
    assert max_row_counts[1] <= 2.3 * max_row_counts[0]


@pytest.mark.parametrize("min_common", [1, 3])
def test_suggestions_for_user_subset_match_full_search(spark, any_size, min_common):
    links = (
        generate_varied_links()
        + _generate_random_hub_links(6, 3, 150)
        + make_bidirectional_links([(0, 1), (1, 2), (1000, 100), (1001, 100)])
    )
    graph = brute_force.build_friend_graph(links)
    users = [0, 1, *sorted(graph)[::9]]
    query_users_df = make_df(
        spark, "user_id bigint", [(user,) for user in [*users, 0, None, 987_654]]
    )
    result_df = matching.suggest_friends_for_users(
        Network(make_df(spark, "friend_links", links)), query_users_df, 4, min_common
    )
    assert collect_row_counts(result_df) == Counter(
        row
        for row in brute_force.compute_suggestions(graph, 4, min_common)
        if row[0] in users
    )


def _generate_ring_with_hub(num_users: int) -> list[tuple[int, int]]:
    ring_edges = (
        (1 + user, 1 + (user + offset) % num_users)
        for user in range(num_users)
        for offset in (1, 2, 5)
    )
    return make_bidirectional_links(
        [*ring_edges, *((0, 1 + user) for user in range(num_users))]
    )


def _create_link_changes_df(spark, changes: list[tuple], first_id: int = 0):
    return make_df(
        spark,
        "link_changes",
        [
            (n, *change, timestamp_at(n), timestamp_at(n))
            for n, change in enumerate(changes, first_id)
        ],
    )


@pytest.mark.parametrize("kind, ends", [("add", (50, 900)), ("remove", (50, 51))])
def test_single_friendship_change_near_hub_writes_only_small_tables(
    spark, tmp_path, monkeypatch, kind, ends
):
    links = set(_generate_ring_with_hub(5000)) - {(0, 50)}
    view = Suggestions(spark, str(tmp_path), count=3).start(
        make_df(spark, "friend_links", links)
    )
    row_counts, original_write = [], scratch._write

    def write_spy(df, path, metrics):
        result_df, observed = original_write(
            df, path, metrics | {"written": "count(*)"}
        )
        row_counts.append(observed["written"])
        return result_df, observed

    monkeypatch.setattr(scratch, "_write", write_spy)
    changed_df = view.apply(
        _create_link_changes_df(
            spark, [(*link, kind) for link in make_bidirectional_links([ends])]
        )
    )
    graph = brute_force.build_friend_graph(
        links ^ set(make_bidirectional_links([ends]))
    )
    affected = graph[ends[0]] | graph[ends[1]] | set(ends)
    assert {0} < {row.user_id for row in changed_df.collect()} <= affected and max(
        row_counts
    ) < 50 * len(affected)
    stored_df = view.result().filter(f"user_id IN {tuple(affected)}")
    assert collect_row_counts(stored_df) == Counter(
        brute_force.compute_suggestions(graph, 3, users=affected)
    )


def test_stored_suggestions_match_full_recompute_after_each_batch(
    spark, tmp_path, any_size
):
    rng = random.Random(2)
    links = set(_generate_ring_with_hub(60)) - set(
        make_bidirectional_links((0, user) for user in range(1, 60, 3))
    )
    view = Suggestions(spark, str(tmp_path)).start(
        make_df(spark, "friend_links", links)
    )
    view.search_share, view.few_changes = 1, 2
    for batch, size in enumerate([3, 12]):
        added = set(
            make_bidirectional_links(rng.sample(range(64), 2) for _ in range(size))
        ) | {tuple(rng.sample(range(64), 2))}
        removed = set(rng.sample(sorted(links - added), size)) | {
            (7, friend) for friend in range(64) if batch
        }
        changes = [(*link, "add") for link in added] + [
            (*link, "remove") for link in removed
        ]
        view.apply(_create_link_changes_df(spark, changes, 100 * batch))
        links = (links | added) - removed
        assert collect_row_counts(view.result()) == Counter(
            brute_force.compute_suggestions(brute_force.build_friend_graph(links))
        )
