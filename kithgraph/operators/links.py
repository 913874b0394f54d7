"""Representations of a friendship graph and conversions between them.

adjacency  (user_id, friends)            one row of a friend list; a user may have several
links      (user_id, friend_id)          a directed edge: the user lists the friend
pairs      (user_a, user_b, reciprocal)  an undirected edge, user_a < user_b: at least one lists the other

Two users are friends when each lists the other.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.formats import id_list
from kithgraph.plans.ordered import collect_sorted, add_row_numbers

LINK_KEYS = ["user_id", "friend_id"]
PAIR_KEYS = ["user_a", "user_b"]


def explode_adjacency(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into one link per entry."""
    return adjacency.selectExpr("user_id", "explode(friends) AS friend_id")


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Drop self-links and links with a null id."""
    return links.filter("user_id <> friend_id").select(*LINK_KEYS)


def clean_links(links: DataFrame) -> DataFrame:
    """Drop invalid links and deduplicate the rest."""
    return filter_valid_links(links).distinct()


def count_link_occurrences(links: DataFrame) -> DataFrame:
    """Count the occurrences of each valid link as `times_listed`."""
    return (
        filter_valid_links(links)
        .groupBy(*LINK_KEYS)
        .agg(F.count("*").alias("times_listed"))
    )


def friend_counts(links: DataFrame) -> DataFrame:
    """Return (user_id, friend_count), the out-degree of each user in cleaned links."""
    return links.groupBy("user_id").agg(F.count("*").alias("friend_count"))


def merge_adjacency(adjacency: DataFrame) -> DataFrame:
    """Merge each user's rows into one sorted, deduplicated list. Users with no valid links are omitted."""
    links = clean_links(explode_adjacency(adjacency))
    return collect_sorted(links, ["user_id"], "friend_id", "friends").drop("item_count")


def format_friend_lists(links: DataFrame) -> DataFrame:
    """Format cleaned links as (user_id, friend_count, friends), with friends sorted and comma-separated."""
    lists = collect_sorted(links, ["user_id"], "friend_id", "friends", render=id_list)
    return lists.selectExpr("user_id", "item_count AS friend_count", "friends")


def chunk_friend_lists(links: DataFrame, piece_size: int) -> DataFrame:
    """Split each sorted friend list into comma-separated chunks of at most `piece_size` ids.

    Takes cleaned links and returns (user_id, piece_no, friends), with piece_no starting at 1.
    """
    if piece_size < 1:
        raise ValueError("piece_size must be positive")
    numbered_links = add_row_numbers(links, ["user_id"], ["friend_id"], "place")
    chunks = numbered_links.groupBy(
        "user_id", F.expr(f"(place - 1) div {piece_size} + 1 AS piece_no")
    )
    return chunks.agg(
        id_list(F.sort_array(F.collect_list("friend_id"))).alias("friends")
    )


def canonical_pair_sql(first_col: str, second_col: str) -> list[str]:
    """Return SQL expressions that order two non-null ids as (user_a, user_b)."""
    return [
        f"least({first_col}, {second_col}) AS user_a",
        f"greatest({first_col}, {second_col}) AS user_b",
    ]


def get_distinct_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return the distinct unordered pairs in two id columns."""
    return (
        df.filter(f"{first_col} <> {second_col}")
        .selectExpr(*canonical_pair_sql(first_col, second_col))
        .distinct()
    )


def build_friend_pairs(links: DataFrame) -> DataFrame:
    """Aggregate raw or cleaned links into pairs with a single shuffle."""
    canonical_links = filter_valid_links(links).selectExpr(
        *canonical_pair_sql("user_id", "friend_id"), "user_id < friend_id AS up"
    )
    return canonical_links.groupBy(*PAIR_KEYS).agg(
        F.expr("bit_or(if(up, 1, 2)) = 3 AS reciprocal")
    )


def friendships(links: DataFrame) -> DataFrame:
    """Return (user_a, user_b) for every pair of users who list each other."""
    return build_friend_pairs(links).filter("reciprocal").select(*PAIR_KEYS)


def symmetrize_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each pair into two links, one in each direction."""
    directions_sql = "inline(array(struct(user_a AS a, user_b AS b), struct(user_b AS a, user_a AS b)))"
    return pairs.selectExpr(f"{directions_sql} AS (user_id, friend_id)", *extra_cols)


def filter_pairs(pairs: DataFrame, requested_pairs: DataFrame) -> DataFrame:
    """Keep the pairs that match a (user_a, user_b) of `requested_pairs`, in either order.

    `requested_pairs` can be of any size.
    """
    return pairs.join(
        get_distinct_pairs(requested_pairs, *PAIR_KEYS), PAIR_KEYS, "left_semi"
    )


def extract_links_for_pairs(
    adjacency: DataFrame, pairs: Iterable[tuple[int, int]]
) -> DataFrame:
    """Return cleaned links for the users in a small set of pairs. Other users' lists are never exploded."""
    user_ids = sorted({user_id for pair in pairs for user_id in pair})
    return clean_links(
        explode_adjacency(adjacency.filter(F.col("user_id").isin(user_ids)))
    )


def select_pair(adjacency: DataFrame, first_id: int, second_id: int) -> DataFrame:
    """Return the pair row for two users given in either order, or no rows if neither lists the other."""
    links = extract_links_for_pairs(adjacency, [(first_id, second_id)])
    return build_friend_pairs(
        links.filter(F.col("friend_id").isin(first_id, second_id))
    )
