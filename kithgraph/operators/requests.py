"""Queries over a large table of requested user pairs, which need not be linked.

Every query starts from the distinct pairs and scans the shorter of the two friend lists, avoiding
redundant work for frequently requested or high-degree users. `links` must already be cleaned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.changes import filter_valid_adds
from kithgraph.operators.links import (
    LINK_KEYS,
    PAIR_KEYS,
    get_distinct_pairs,
    build_friend_pairs,
    canonical_pair_sql,
)
from kithgraph.operators.mutual import (
    common_counts,
    add_pair_placeholders,
    intersect_friend_lists,
    format_mutual_friend_lists,
    build_mutual_rows_for_pairs,
    expand_shorter_lists,
)
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize, share
from kithgraph.plans.skew import skew_join, join_endpoints


def get_requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct requested (user_a, user_b) pairs, excluding self-pairs."""
    return get_distinct_pairs(requests, "user_id", "other_id")


def _get_linked_pairs(requests: DataFrame, links: DataFrame) -> DataFrame:
    return materialize(
        build_friend_pairs(links).join(
            get_requested_pairs(requests), PAIR_KEYS, "left_semi"
        )
    )


def build_requested_mutual_rows(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Build mutual-friend rows for the requested pairs in which either user lists the other."""
    return build_mutual_rows_for_pairs(_get_linked_pairs(requests, links), links)


def answer_requests(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Return (request_id, outcome, mutual_friends) for distinct requests. The list is null for unlinked pairs."""
    linked_pairs = _get_linked_pairs(requests, links)
    pair_results = format_mutual_friend_lists(
        build_mutual_rows_for_pairs(linked_pairs, links)
    ).join(linked_pairs, PAIR_KEYS)
    keyed_requests = requests.selectExpr(
        "request_id", *canonical_pair_sql("user_id", "other_id")
    )
    outcome_sql = """CASE WHEN reciprocal THEN 'friends' WHEN NOT reciprocal THEN 'one_sided'
                      WHEN user_a < user_b THEN 'not_linked' ELSE 'invalid' END"""
    return skew_join(keyed_requests, pair_results, PAIR_KEYS, "left").selectExpr(
        "request_id", f"{outcome_sql} AS outcome", "mutual_friends"
    )


def _mark_friends(pairs: DataFrame, network: Network) -> DataFrame:
    flagged = pairs.join(
        network.friendships.selectExpr("*", "true AS are_friends"), PAIR_KEYS, "left"
    )
    return flagged.fillna({"are_friends": False})


def score_pairs(pairs: DataFrame, network: Network) -> DataFrame:
    """Add are_friends, common_count, jaccard and adamic_adar to distinct pairs."""
    pairs = share(pairs)
    common_friends = intersect_friend_lists(pairs, network.links, network.counts)
    with_friend_degrees = skew_join(
        common_friends, network.counts.toDF("friend_id", "popularity"), ["friend_id"]
    )
    pair_scores = (
        add_pair_placeholders(with_friend_degrees, pairs)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("friend_id").alias("common_count"),
            F.expr("coalesce(sum(1 / ln(popularity)), 0) AS adamic_adar"),
        )
    )
    with_endpoint_degrees = join_endpoints(
        _mark_friends(pair_scores, network), network.counts, "left"
    )
    jaccard_sql = "if(common_count = 0, 0, common_count / (friend_count_a + friend_count_b - common_count))"
    return with_endpoint_degrees.selectExpr(
        *PAIR_KEYS,
        "are_friends",
        "common_count",
        f"{jaccard_sql} AS jaccard",
        "adamic_adar",
    )


def _find_lowest_common_friend(pairs: DataFrame, network: Network) -> DataFrame:
    common_friends = intersect_friend_lists(pairs, network.links, network.counts)
    return common_friends.groupBy(*PAIR_KEYS).agg(F.min("friend_id").alias("via_id"))


def compute_pair_distances(pairs: DataFrame, network: Network) -> DataFrame:
    """Add `hops`, the distance if at most 3, and `via_id`, user_a's lowest-id friend on a shortest path.

    Two users are three hops apart when a friend of one shares a friend with the other. The first
    hop is expanded from the lower-degree user, and only for pairs that are still unresolved.
    """
    pairs = materialize(_mark_friends(pairs, network))
    non_friend_pairs = pairs.filter("NOT are_friends").select(*PAIR_KEYS)
    two_hop_results = materialize(
        pairs.join(
            _find_lowest_common_friend(non_friend_pairs, network), PAIR_KEYS, "left"
        )
    )

    unresolved_pairs = two_hop_results.filter(
        "NOT are_friends AND via_id IS NULL"
    ).select(*PAIR_KEYS)
    first_hops = share(
        expand_shorter_lists(unresolved_pairs, network.links, network.counts)
    )
    candidate_pairs = materialize(
        first_hops.select(*LINK_KEYS).distinct().toDF(*PAIR_KEYS)
    )
    three_hop_paths = skew_join(
        first_hops,
        _find_lowest_common_friend(candidate_pairs, network).toDF(
            *LINK_KEYS, "bridge_id"
        ),
        LINK_KEYS,
    )
    # bridge_id is a friend of user_id, and friend_id is a friend of the pair's other user.
    three_hop_results = three_hop_paths.groupBy(*PAIR_KEYS).agg(
        F.expr("min(if(user_id = user_a, bridge_id, friend_id)) AS far_via_id")
    )

    hops_sql = "CASE WHEN are_friends THEN 1L WHEN via_id IS NOT NULL THEN 2 WHEN far_via_id IS NOT NULL THEN 3 END"
    return two_hop_results.join(three_hop_results, PAIR_KEYS, "left").selectExpr(
        *PAIR_KEYS, f"{hops_sql} AS hops", "coalesce(via_id, far_via_id) AS via_id"
    )


def get_unlinked_requested_pairs(
    requests: DataFrame, links: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return (user_a, user_b, linked) for unlinked requested pairs, flagging whether either added the other."""
    unlinked_pairs = get_requested_pairs(requests).join(
        links.selectExpr(*canonical_pair_sql(*LINK_KEYS)), PAIR_KEYS, "left_anti"
    )
    added_pairs = get_distinct_pairs(filter_valid_adds(changes), *LINK_KEYS).selectExpr(
        "*", "true AS linked"
    )
    return unlinked_pairs.join(added_pairs, PAIR_KEYS, "left").fillna({"linked": False})


def compute_closure_by_mutual_count(
    requests: DataFrame, links: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count unlinked requested pairs per common_count, with the number and fraction that became linked."""
    with_common_counts = common_counts(
        materialize(get_unlinked_requested_pairs(requests, links, changes)), links
    )
    return with_common_counts.groupBy("common_count").agg(
        F.expr("count(*) AS pair_count"),
        F.expr("count_if(linked) AS linked_count"),
        F.expr("count_if(linked) / count(*) AS linked_share"),
    )
