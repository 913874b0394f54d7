"""All-pairs searches based on mutual friends: suggestions, duplicate accounts and similar lists.

A naive self-join on friend_id is quadratic in the longest friend list. These searches are exact, but
never join two users through a friend who is among the highest-degree friends of both. Such friends
are called the user's anchors. They are attached to the user's rows as a short array, so shared
anchors can still be counted for every pair found through other friends. The few users who qualify
as suggestions through anchors alone are found by a top-k overlap search.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.links import (
    LINK_KEYS,
    PAIR_KEYS,
    symmetrize_pairs,
    canonical_pair_sql,
)
from kithgraph.operators.mutual import intersect_friend_lists
from kithgraph.operators.network import Network
from kithgraph.operators.overlaps import best_overlaps
from kithgraph.operators.profiles import parse_birth_dates
from kithgraph.plans.ordered import get_top_n_per_group, add_row_numbers
from kithgraph.plans.scratch import materialize, measure, share
from kithgraph.plans.skew import (
    POPULAR_USERS_BROADCAST_BYTES,
    join_in_tiles,
    skew_join,
    join_endpoints,
)
from kithgraph.settings import POPULAR_FRIEND_COUNT

# Minimum number of mutual friends required for a suggestion.
MIN_COMMON_FRIENDS = 2


def _select_top_anchors(links: DataFrame, network: Network, count: int) -> DataFrame:
    """Return (user_id, anchors) with up to `count` of each user's most popular friends.

    Users with no friend above the popularity threshold are omitted.
    """
    threshold = POPULAR_FRIEND_COUNT.get(links.sparkSession)
    popular_users = share(
        network.counts.filter(f"friend_count > {threshold}").toDF(
            "friend_id", "popularity"
        )
    )
    top_friends = get_top_n_per_group(
        skew_join(links, popular_users, ["friend_id"]),
        "user_id",
        "popularity DESC, friend_id",
        count,
    )
    return materialize(
        top_friends.groupBy("user_id").agg(
            F.expr("sort_array(collect_list(friend_id)) AS anchors")
        )
    )


def _matches_to_evidence(
    matches: DataFrame, path_count: int, *extra_cols: str
) -> DataFrame:
    shared_anchors_sql = "if(anchors IS NULL OR other_anchors IS NULL, 0, size(array_intersect(anchors, other_anchors)))"
    return matches.selectExpr(
        *extra_cols,
        *canonical_pair_sql("user_id", "other_id"),
        f"{path_count} AS paths",
        f"{shared_anchors_sql} AS shared_anchors",
    )


def _find_non_anchor_paths(
    links: DataFrame, anchors: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per user pair and mutual friend, unless that friend is an anchor of both users.

    If `links` has a `seeks` column, only pairs where it is true for at least one user are generated.
    """
    anchored_sql = "coalesce(array_contains(anchors, friend_id), false) AS anchored"
    flagged_links = share(
        skew_join(links, anchors, ["user_id"], "left").selectExpr("*", anchored_sql)
    )
    non_anchor_links = flagged_links.filter("NOT anchored").drop("anchored")
    other_links = flagged_links.withColumnsRenamed(
        {"user_id": "other_id", "anchors": "other_anchors"}
    )
    join_inputs = [(non_anchor_links, other_links)]
    if "seeks" in links.columns:
        join_inputs = [
            (non_anchor_links.filter("seeks"), other_links),
            (non_anchor_links.filter("NOT seeks"), other_links.filter("seeks")),
        ]
    joined_dfs = (
        join_in_tiles(left.drop("seeks"), right, [*within, "friend_id"])
        for left, right in join_inputs
    )
    return _matches_to_evidence(
        reduce(DataFrame.unionByName, joined_dfs).filter(
            "anchored OR user_id < other_id"
        ),
        1,
        *within,
    )


def _aggregate_evidence(evidence: DataFrame, *extra_cols: str) -> DataFrame:
    return evidence.groupBy(*PAIR_KEYS, *extra_cols).agg(
        F.expr("sum(paths) + max(shared_anchors) AS common_count")
    )


def _select_all_anchors(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (user_id, anchors) with all popular friends of higher degree than the user, by ascending degree.

    Each array has at most sqrt(2m) elements in a network of m friendships.
    """
    popular_users = share(
        counts.filter(f"friend_count > {POPULAR_FRIEND_COUNT.get(counts.sparkSession)}")
    )
    links_to_popular = skew_join(
        links,
        popular_users.toDF("friend_id", "popularity"),
        ["friend_id"],
        allowance=POPULAR_USERS_BROADCAST_BYTES,
    )
    links_with_degrees = skew_join(
        links_to_popular,
        popular_users,
        ["user_id"],
        "left",
        keys_like=links,
        allowance=POPULAR_USERS_BROADCAST_BYTES,
    )
    sorted_anchors = F.expr(
        "sort_array(collect_list(struct(popularity, friend_id))).friend_id AS anchors"
    )
    return (
        links_with_degrees.filter("popularity > coalesce(friend_count, 0)")
        .groupBy("user_id")
        .agg(sorted_anchors)
    )


def _build_evidence(
    links: DataFrame,
    counts: DataFrame,
    target_users: DataFrame,
    count: int,
    min_common: int,
) -> DataFrame:
    """Combine non-anchor paths with each target user's top anchor overlaps.

    The overlap search needs `count` matches per target user, plus enough to cover the user and their
    existing friends, who are filtered out later.
    """
    anchors, metrics = measure(
        _select_all_anchors(links, counts),
        size=f"count_if(size(anchors) >= {min_common})",
    )
    required_counts = target_users.selectExpr(
        "user_id", f"{count} + 1 + friend_count AS need"
    )
    anchor_overlaps = best_overlaps(
        anchors.toDF("user_id", "items"), metrics["size"], required_counts, min_common
    )
    return _find_non_anchor_paths(links, anchors).union(
        anchor_overlaps.selectExpr(
            *canonical_pair_sql("user_id", "other_id"), "0", "overlap"
        )
    )


def build_suggestion_evidence(
    network: Network, count: int, min_common: int
) -> DataFrame:
    """Return (user_a, user_b, paths, shared_anchors) rows that aggregate to candidate pairs' mutual friend counts."""
    return _build_evidence(
        network.links, network.counts, network.counts, count, min_common
    )


def _find_non_friend_candidates(
    evidence: DataFrame, friendships: DataFrame, min_common: int
) -> DataFrame:
    candidates = _aggregate_evidence(evidence.filter("user_a <> user_b")).filter(
        f"common_count >= {min_common}"
    )
    return symmetrize_pairs(
        candidates.join(friendships.hint("merge"), PAIR_KEYS, "left_anti"),
        "common_count",
    )


def rank_candidates(strangers: DataFrame, count: int) -> DataFrame:
    """Rank (user_id, friend_id, common_count) candidates and return the top `count` suggestions per user."""
    top_candidates = get_top_n_per_group(
        strangers, "user_id", "common_count DESC, friend_id", count
    )
    return top_candidates.selectExpr(
        "user_id",
        "place AS suggestion_rank",
        "friend_id AS suggested_id",
        "common_count",
    )


def suggest_friends(
    network: Network, count: int = 10, min_common: int = MIN_COMMON_FRIENDS
) -> DataFrame:
    """Suggest the non-friends who have the most mutual friends with each user.

    Returns (user_id, suggestion_rank, suggested_id, common_count).
    """
    evidence = build_suggestion_evidence(network, count, min_common)
    return rank_candidates(
        _find_non_friend_candidates(evidence, network.friendships, min_common), count
    )


def _get_candidate_links(
    network: Network, own: DataFrame, min_common: int
) -> DataFrame:
    """Return the links from all suggestion candidates to the target users' friends.

    `own` holds the target users' links. A candidate who shares `min_common` friends with a user must
    share one outside the user's `min_common - 1` most popular friends, so the neighbors of those
    popular friends are not expanded.
    """
    links_with_degree = skew_join(
        own, network.counts.toDF("friend_id", "popularity"), ["friend_id"]
    )
    most_popular = get_top_n_per_group(
        links_with_degree, "user_id", "popularity DESC, friend_id", min_common - 1
    )
    links_with_rank = own.join(most_popular, LINK_KEYS, "left")
    friends = materialize(
        links_with_rank.groupBy("friend_id").agg(F.expr("any(place IS NULL) AS walked"))
    )
    candidates = (
        skew_join(network.links, friends.filter("walked"), ["friend_id"], "left_semi")
        .select("user_id")
        .distinct()
    )
    candidate_links = skew_join(
        network.links, materialize(candidates), ["user_id"], "left_semi"
    )
    return skew_join(candidate_links, friends, ["friend_id"], "left_semi").select(
        *LINK_KEYS
    )


def suggest_friends_for_users(
    network: Network,
    users: DataFrame,
    count: int = 10,
    min_common: int = MIN_COMMON_FRIENDS,
) -> DataFrame:
    """Return the `suggest_friends` rows for the given user_ids. Cost scales with their neighborhoods.

    The rest of the network is scanned but never shuffled or self-joined, even if the users are all
    friends with one hub. With two such hubs, the smaller hub's neighbors are expanded.
    """
    target_users = materialize(network.counts.join(users, "user_id", "left_semi"))
    target_links = materialize(
        skew_join(network.links, target_users, ["user_id"], "left_semi")
    )
    candidate_links = skew_join(
        _get_candidate_links(network, target_links, min_common),
        target_users,
        ["user_id"],
        "left",
    )
    candidate_links = materialize(
        candidate_links.selectExpr(*LINK_KEYS, "friend_count IS NOT NULL AS seeks")
    )
    evidence = _build_evidence(
        candidate_links, network.counts, target_users, count, min_common
    )
    candidates = _find_non_friend_candidates(
        evidence, target_links.selectExpr(*canonical_pair_sql(*LINK_KEYS)), min_common
    )
    return rank_candidates(
        skew_join(candidates, target_users, ["user_id"], "left_semi"), count
    )


def find_duplicate_accounts(
    network: Network, profiles: DataFrame, min_common: int = 2
) -> DataFrame:
    """Find users with the same name and birth date and at least `min_common` mutual friends.

    Returns (user_a, user_b, dob, common_count). Each user has at most `min_common - 1` anchors, so
    every qualifying pair has a mutual friend who is not a shared anchor.
    """
    blocking_keys = ["name", "dob"]
    normalized_profiles = parse_birth_dates(profiles).selectExpr(
        "user_id", "lower(trim(user_name)) AS name", "dob"
    )
    normalized_profiles = share(
        normalized_profiles.filter("name <> '' AND dob IS NOT NULL")
    )
    # Identify each group by its lowest user id, which is much cheaper to shuffle than a name.
    groups = normalized_profiles.groupBy(*blocking_keys).agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("members")
    )
    candidates = skew_join(
        normalized_profiles, groups.filter("members > 1"), blocking_keys
    ).select("user_id", "group_id", "dob")

    links = materialize(skew_join(network.links, share(candidates), ["user_id"]))
    paths = _find_non_anchor_paths(
        links,
        _select_top_anchors(links, network, min_common - 1),
        within=["group_id", "dob"],
    )
    return _aggregate_evidence(paths, "dob").filter(f"common_count >= {min_common}")


def find_similar_lists(
    network: Network, min_jaccard: float = 0.5, min_friends: int = 5
) -> DataFrame:
    """Return (user_a, user_b, jaccard) for friend sets with a Jaccard similarity of at least `min_jaccard`.

    Uses prefix filtering, with each list sorted by ascending friend degree. If two lists share n
    friends, the first shared one precedes their last n - 1 entries, so only those prefixes are
    joined (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A 64-bit
    fingerprint of each list prunes most candidate pairs, since every differing bit implies a friend
    who is not shared. The remaining pairs are verified exactly, with no false negatives.
    """

    def min_overlap_sql(size: str, other_size: str) -> str:
        return (
            f"ceil({min_jaccard / (1 + min_jaccard)}D * ({size} + {other_size}) - 1e-6)"
        )

    fingerprint = F.expr("bit_or(shiftleft(1L, int(xxhash64(friend_id) & 63))) AS bits")
    user_stats = materialize(
        network.links.groupBy("user_id").agg(F.count("*").alias("size"), fingerprint)
    )
    links_with_stats = (
        join_endpoints(network.links, user_stats, ends=LINK_KEYS)
        .filter(f"size_a >= {min_friends}")
        .drop("bits_b")
    )
    numbered_links = add_row_numbers(
        links_with_stats, ["user_id"], ["size_b", "friend_id"], "place"
    )
    entries = numbered_links.selectExpr(
        *LINK_KEYS, "size_a AS size", "size_a - place + 1 AS room", "bits_a AS bits"
    )
    prefixes = materialize(
        entries.filter(
            f"room >= {min_overlap_sql('size', f'greatest({min_friends}, {min_jaccard}D * size)')}"
        )
    )

    index_prefixes = prefixes.filter(f"room >= {min_overlap_sql('size', 'size')}")
    probe_prefixes = prefixes.toDF(
        "other_id", "friend_id", "other_size", "other_room", "other_bits"
    )
    max_overlap_sql = "least(room, other_room, (size + other_size - bit_count(bits ^ other_bits)) div 2)"
    prefix_matches = join_in_tiles(
        index_prefixes, probe_prefixes, ["friend_id"]
    ).filter(
        f"(size, user_id) < (other_size, other_id) AND {max_overlap_sql} >= {min_overlap_sql('size', 'other_size')}"
    )
    candidates = prefix_matches.selectExpr(
        *canonical_pair_sql("user_id", "other_id"), "size + other_size AS sizes"
    ).distinct()

    counts = user_stats.selectExpr("user_id", "size AS friend_count")
    shared = intersect_friend_lists(materialize(candidates), network.links, counts)
    scored = (
        shared.groupBy(*PAIR_KEYS, "sizes")
        .count()
        .selectExpr(*PAIR_KEYS, "count / (sizes - count) AS jaccard")
    )
    return scored.filter(F.col("jaccard") >= min_jaccard)
