"""The four standard reports over adjacency lists, and their (key, value) text formatters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.formats import wrap_in_brackets, detail_list, id_list, pair_key
from kithgraph.operators import mutual
from kithgraph.operators.ages import add_friend_ages, compute_max_age_by_user
from kithgraph.operators.links import (
    filter_pairs,
    explode_adjacency,
    build_friend_pairs,
    extract_links_for_pairs,
    filter_valid_links,
)
from kithgraph.operators.profiles import get_latest_profiles, compute_user_ages
from kithgraph.plans.scratch import materialize, share
from kithgraph.plans.skew import requires_shuffle

# Default user pairs for the mutual-friends report.
DEFAULT_PAIRS = ((0, 1), (20, 28193), (1, 29826), (6222, 19272), (28041, 28056))


def _build_mutual_rows_from_adjacency(
    adjacency: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    links = materialize(extract_links_for_pairs(adjacency, pairs))
    pairs_literal = F.lit([list(pair) for pair in pairs]).cast("array<array<bigint>>")
    requested_pairs = adjacency.sparkSession.tvf.explode(pairs_literal).selectExpr(
        "col[0] AS user_a", "col[1] AS user_b"
    )
    return mutual.build_mutual_rows_for_pairs(
        share(filter_pairs(build_friend_pairs(links), requested_pairs)), links
    )


def get_mutual_friends_for_pairs(
    adjacency: DataFrame, pairs: Sequence[tuple[int, int]] = DEFAULT_PAIRS
) -> DataFrame:
    """Return (user_a, user_b, mutual_friends) for each given pair in which either user lists the other."""
    return mutual.mutual_friends(_build_mutual_rows_from_adjacency(adjacency, pairs))


def compute_pair_counts(adjacency: DataFrame) -> DataFrame:
    """Return (user_a, user_b, mutual_count) for every linked pair, including zero counts."""
    return mutual.count_mutual_friends(
        mutual.build_mutual_rows(explode_adjacency(materialize(adjacency)))
    )


def find_max_mutual_pairs(adjacency: DataFrame) -> DataFrame:
    """Return (user_a, user_b, mutual_count) for every pair tied for the most mutual friends."""
    return mutual.get_top_pairs_with_ties(materialize(compute_pair_counts(adjacency)))


def get_mutual_friend_details(
    adjacency: DataFrame,
    profiles: DataFrame,
    user_id: int,
    other_id: int,
    order: str | None = None,
) -> DataFrame:
    """Return (user_a, user_b, details) for two users in either order, or no row if neither lists the other.

    If users have multiple profiles, `order` names the column used to select the latest one.
    Only the mutual friends' profiles are deduplicated.
    """
    mutual_rows = materialize(
        _build_mutual_rows_from_adjacency(adjacency, [(user_id, other_id)])
    )
    friend_profiles = profiles.join(
        mutual_rows.selectExpr("friend_id AS user_id"), "user_id", "left_semi"
    )
    return mutual.collect_details(
        mutual.join_profiles(
            mutual_rows,
            get_latest_profiles(friend_profiles, order) if order else friend_profiles,
        )
    )


def compute_max_friend_age(
    adjacency: DataFrame, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return (user_id, max_friend_age) on `as_of` (default: today) for every user who lists a friend."""
    links = filter_valid_links(explode_adjacency(adjacency))
    ages = share(compute_user_ages(profiles, as_of))
    # Duplicates do not affect the maximum, so deduplicate only if the join requires a shuffle.
    return compute_max_age_by_user(
        add_friend_ages(
            links.distinct() if requires_shuffle(links, ages) else links, ages
        )
    )


def format_mutual_friends(mutual_friends: DataFrame) -> DataFrame:
    """Format rows with key `a,b` and value `id,id,...`."""
    return mutual_friends.select(
        pair_key().alias("key"), id_list(F.col("mutual_friends")).alias("value")
    )


def format_counts(counts: DataFrame) -> DataFrame:
    """Format rows with key `a,b` and the mutual friend count as the value."""
    return counts.select(
        pair_key().alias("key"), F.expr("string(mutual_count) AS value")
    )


def format_details(details: DataFrame) -> DataFrame:
    """Format rows with key `a,b` and value `[name:date,name:date]`."""
    return details.select(
        pair_key().alias("key"),
        wrap_in_brackets(detail_list(F.col("details"))).alias("value"),
    )


def format_max_ages(ages: DataFrame) -> DataFrame:
    """Format rows with the user id as the key and the maximum friend age (empty if unknown) as the value."""
    return ages.selectExpr(
        "string(user_id) AS key", "coalesce(string(max_friend_age), '') AS value"
    )
