"""Check the shuffle, spill and output bytes per link of the whole-network jobs."""

import json
import random
from itertools import combinations

import numpy as np
import pytest

from kithgraph import settings
from kithgraph.graph import cohesion, communities, estimates, ranking
from kithgraph.operators import matching, mutual
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize
from tests.helpers import collect_by_key, make_df, session_settings
from tests.networks import make_bidirectional_links

# With these settings, the table of popular users exceeds Spark's auto-broadcast threshold.
_LOW_POPULARITY_THRESHOLD_CONF = {
    settings.SMALL_INPUT_BYTES.key: -1,
    settings.POPULAR_FRIEND_COUNT.key: 8,
    "spark.sql.autoBroadcastJoinThreshold": 1,
}


@pytest.fixture(scope="module")
def network(spark) -> Network:
    """Build a shallow tree of 6,000 users with 1,500 additional random friendships."""
    rng = random.Random(0)
    ids = rng.sample(range(10**9), 6000)
    tree_edges = [(ids[i], ids[rng.randrange(1 + i // 8)]) for i in range(1, len(ids))]
    source_network = Network(
        make_df(
            spark,
            "friend_links",
            make_bidirectional_links(
                tree_edges + [rng.sample(ids, 2) for _ in range(1500)]
            ),
        )
    )
    return Network.of_tables(source_network.friendships, source_network.counts)


@pytest.fixture
def bytes_per_link(spark, tmp_path, network):
    """Return a function that runs a job and measures its disk bytes per link from a dedicated event log."""

    def measure_disk_usage(job) -> float:
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            conf,
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            job().toArrow()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        bytes_written = sum(
            task_metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            + task_metrics["Disk Bytes Spilled"]
            + task_metrics["Output Metrics"]["Bytes Written"]
            for event in events
            if (task_metrics := event.get("Task Metrics"))
        )
        assert bytes_written
        return bytes_written / network.links.count()

    return measure_disk_usage


def test_distance_profile_avoids_shuffling_large_sketches(network, bytes_per_link):
    assert bytes_per_link(lambda: estimates.estimate_distance_profile(network)) < 400


def test_distance_profile_counts_small_component_with_large_share_of_pairs(spark):
    links = make_bidirectional_links(
        [
            *((0, follower) for follower in range(1, 150)),
            *((user, user + 1) for user in range(1000, 41000, 2)),
        ]
    )
    actual = collect_by_key(
        estimates.estimate_distance_profile(
            Network(make_df(spark, "friend_links", links)), hops=2
        )
    )
    assert actual == {1: 20_149, 2: pytest.approx(20_000 + 150 * 149 / 2, rel=0.05)}


def test_pagerank_propagates_only_compact_deltas(network, bytes_per_link):
    assert bytes_per_link(lambda: ranking.compute_pagerank(network.links)) < 300


def test_core_numbers_propagate_only_decreases(network, bytes_per_link):
    assert bytes_per_link(lambda: cohesion.compute_core_numbers(network)) < 80


def test_trust_rank_messages_omit_ids(network, bytes_per_link):
    verdicts_df = network.counts.selectExpr("user_id", "user_id % 50 > 0 AS is_fake")
    assert (
        bytes_per_link(lambda: ranking.compute_trust_rank(network, verdicts_df)) < 160
    )


def test_anchor_selection_avoids_shuffling_all_links(spark, network, bytes_per_link):
    with session_settings(spark, _LOW_POPULARITY_THRESHOLD_CONF):
        assert (
            bytes_per_link(
                lambda: matching._select_all_anchors(network.links, network.counts)
            )
            < 10
        )


def test_initial_modularity_assignment_avoids_shuffling_votes(network, bytes_per_link):
    assert (
        bytes_per_link(
            lambda: communities.detect_modularity_communities(network, tolerance=1)
        )
        < 170
    )


def test_label_propagation_counts_labels_in_receiving_task(network, bytes_per_link):
    assert bytes_per_link(lambda: communities.detect_label_communities(network)) < 140


def test_converged_labels_are_not_resent(spark, bytes_per_link):
    """Labels converge in the first iteration on 8-user cliques with as many total links as the tree fixture."""
    ids = random.Random(0).sample(range(2**62), 268 * 8)
    cliques = [ids[start : start + 8] for start in range(0, len(ids), 8)]
    links = make_bidirectional_links(
        pair for clique in cliques for pair in combinations(clique, 2)
    )
    source_network = Network(make_df(spark, "friend_links", links))
    clique_network = Network.of_tables(
        source_network.friendships, source_network.counts
    )
    with session_settings(spark, {settings.BLOCK_LINKS.key: len(links) // 8}):
        assert (
            bytes_per_link(
                lambda: communities.detect_label_communities(clique_network, steps=19)
            )
            < 120
        )


def test_popularity_ranking_avoids_shuffling_links(spark, network, bytes_per_link):
    links_df = materialize(network.links)
    with session_settings(spark, _LOW_POPULARITY_THRESHOLD_CONF):
        assert (
            bytes_per_link(
                lambda: mutual.count_mutual_friends(mutual.build_mutual_rows(links_df))
            )
            < 65
        )
