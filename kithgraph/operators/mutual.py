"""Mutual friends: the ids that both users of a pair list. A non-reciprocal pair has none.

The intermediate format, "mutual rows", has one (user_a, user_b, friend_id) row per pair and mutual
friend. Each pair also has a placeholder row with a null friend_id, which preserves pairs with no
mutual friends. Rows are collected into lists only in the final step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.formats import wrap_in_brackets, detail_list, id_list
from kithgraph.operators.links import PAIR_KEYS, friend_counts
from kithgraph.operators.triangles import OrientedAdjacency
from kithgraph.plans.ordered import get_top_n, collect_sorted
from kithgraph.plans.scratch import materialize, share
from kithgraph.plans.skew import join_many, skew_join, join_endpoints


def expand_shorter_lists(
    pairs: DataFrame, links: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return one row per pair and friend_id in its shorter list, with the longer list's owner as user_id."""
    pairs_with_counts = join_endpoints(
        pairs, share(friend_counts(links)) if counts is None else counts
    )
    oriented_pairs = pairs_with_counts.selectExpr(
        *pairs.columns,
        "if(friend_count_a <= friend_count_b, user_a, user_b) AS user_id",
        "if(friend_count_a <= friend_count_b, user_b, user_a) AS longer_id",
    )
    entries = join_many(oriented_pairs, links, ["user_id"])
    return entries.selectExpr(*pairs.columns, "longer_id AS user_id", "friend_id")


def compare_friend_lists(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Return each friend_id in a pair's shorter list, with `in_both` set if it is also in the longer list.

    Only the shorter list is expanded per pair, so a high-degree user does not increase the pair's cost.
    """
    flagged_links = links.withColumn("in_both", F.lit(True))
    joined = skew_join(
        expand_shorter_lists(pairs, links),
        flagged_links,
        ["user_id", "friend_id"],
        "left",
    )
    return joined.selectExpr(
        *pairs.columns, "friend_id", "in_both IS NOT NULL AS in_both"
    )


def intersect_friend_lists(
    pairs: DataFrame, links: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return one row per pair and friend_id that both users list, whether or not the pair is linked.

    Expects distinct pairs and cleaned links. Pass `counts` to reuse a precomputed `friend_counts(links)`.
    """
    shared = skew_join(
        expand_shorter_lists(pairs, links, counts), links, ["user_id", "friend_id"]
    )
    return shared.select(*pairs.columns, "friend_id")


def add_pair_placeholders(shared: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a placeholder row with a null friend_id for each pair."""
    return shared.unionByName(pairs, allowMissingColumns=True)


def common_counts(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Add `common_count`, the number of ids both users list. Pairs must be distinct but need not be linked."""
    mutual_rows = add_pair_placeholders(intersect_friend_lists(pairs, links), pairs)
    return mutual_rows.groupBy(*pairs.columns).agg(
        F.count("friend_id").alias("common_count")
    )


def build_mutual_rows(links: DataFrame) -> DataFrame:
    """Build mutual rows for every pair in the network."""
    return OrientedAdjacency(links).mutual_friends()


def build_mutual_rows_for_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Build mutual rows for a subset of the pairs in cleaned links."""
    return add_pair_placeholders(
        intersect_friend_lists(pairs.filter("reciprocal").select(*PAIR_KEYS), links),
        pairs.select(*PAIR_KEYS),
    )


def count_mutual_friends(mutual_rows: DataFrame) -> DataFrame:
    """Return (user_a, user_b, mutual_count), including pairs with a count of zero."""
    return mutual_rows.groupBy(*PAIR_KEYS).agg(
        F.count("friend_id").alias("mutual_count")
    )


def mutual_friends(mutual_rows: DataFrame) -> DataFrame:
    """Return (user_a, user_b, mutual_friends), with the friends as a sorted array."""
    return collect_sorted(mutual_rows, PAIR_KEYS, "friend_id", "mutual_friends").drop(
        "item_count"
    )


def format_mutual_friend_lists(mutual_rows: DataFrame) -> DataFrame:
    """Return (user_a, user_b, mutual_friends, mutual_count), with the friends sorted and comma-separated."""
    lists = collect_sorted(
        mutual_rows, PAIR_KEYS, "friend_id", "mutual_friends", render=id_list
    )
    return lists.withColumnRenamed("item_count", "mutual_count")


def join_profiles(mutual_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each mutual friend's user_name and dob_text, or nulls if the friend has no profile."""
    friend_profiles = profiles.selectExpr(
        "user_id AS friend_id", "user_name", "dob_text"
    )
    return skew_join(mutual_rows, friend_profiles, ["friend_id"], "left").select(
        *PAIR_KEYS, *friend_profiles.columns
    )


def get_mutual_friend_profiles(
    mutual_rows: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one profile row per pair and mutual friend. Pairs with none keep a null placeholder row."""
    mutual_rows = materialize(mutual_rows)
    friend_rows = mutual_rows.filter("friend_id IS NOT NULL")
    pairs_without_mutuals = mutual_rows.filter("friend_id IS NULL").join(
        friend_rows.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_anti"
    )
    return add_pair_placeholders(
        join_profiles(friend_rows, profiles), pairs_without_mutuals
    )


def _project_details(mutual_profiles: DataFrame) -> DataFrame:
    detail_sql = (
        "if(friend_id IS NULL, null, struct(friend_id, user_name, dob_text)) AS detail"
    )
    return mutual_profiles.selectExpr(*PAIR_KEYS, detail_sql)


def collect_details(mutual_profiles: DataFrame) -> DataFrame:
    """Return (user_a, user_b, details), with an array of (friend_id, user_name, dob_text) sorted by id."""
    return collect_sorted(
        _project_details(mutual_profiles), PAIR_KEYS, "detail", "details"
    ).drop("item_count")


def format_detail_lists(mutual_profiles: DataFrame) -> DataFrame:
    """Return (user_a, user_b, details), with details sorted by id and formatted as `[name:date,name:date]`."""
    lists = collect_sorted(
        _project_details(mutual_profiles),
        PAIR_KEYS,
        "detail",
        "details",
        render=detail_list,
    )
    return lists.select(*PAIR_KEYS, wrap_in_brackets(F.col("details")).alias("details"))


def get_top_pairs_with_ties(counts: DataFrame) -> DataFrame:
    """Return all pairs tied for the highest mutual_count. Scans `counts` twice, so materialize it first.

    Unlike a ranking, filtering on the maximum stays parallel even if all pairs tie.
    """
    return counts.filter(
        F.col("mutual_count") == counts.agg(F.max("mutual_count")).scalar()
    )


def get_top_pairs(counts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` pairs by mutual_count, with pair_rank first. Ties are broken by lowest ids."""
    return get_top_n(counts, count, [F.desc("mutual_count"), *PAIR_KEYS], "pair_rank")


def compute_count_distribution(counts: DataFrame) -> DataFrame:
    """Return (mutual_count, pair_count, share_at_most): a histogram with its cumulative distribution."""
    histogram = counts.groupBy("mutual_count").agg(F.count("*").alias("pair_count"))
    return histogram.selectExpr(
        "*",
        "sum(pair_count) OVER (ORDER BY mutual_count) / sum(pair_count) OVER () AS share_at_most",
    )
