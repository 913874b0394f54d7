"""Triangle enumeration, used to compute mutual friends for all linked pairs.

Sending each user's adjacency list to all their friends is quadratic in the maximum degree. Instead,
users are ranked by degree and each edge is stored only at its lower-ranked endpoint. With m edges, no
oriented list has more than sqrt(2m) ids, and the highest-ranked user's is empty. Each triangle is
then found once, by intersecting the oriented lists of its two lower-ranked vertices (Suri and
Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer", 2011).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.evaluation import evaluate_once
from kithgraph.operators.links import PAIR_KEYS, canonical_pair_sql, filter_valid_links
from kithgraph.plans.scratch import materialize, share
from kithgraph.plans.skew import (
    POPULAR_USERS_BROADCAST_BYTES,
    skew_join,
    join_endpoints,
    requires_shuffle,
)
from kithgraph.settings import POPULAR_FRIEND_COUNT


class OrientedAdjacency:
    """Adjacency lists of each user's higher-ranked neighbors, materialized once for reuse across metrics.

    `lists` has one row per user: `friends` holds reciprocal links, `listed` outgoing-only links and
    `listers` incoming-only links. The input may contain duplicates, nulls and self-links.
    """

    def __init__(self, links: DataFrame):
        links = filter_valid_links(links)
        # Low-degree users are ranked by id alone, which keeps the degree lookup table small.
        degree_threshold = 2 * POPULAR_FRIEND_COUNT.get(links.sparkSession)
        endpoints = links.selectExpr("explode(array(user_id, friend_id)) AS user_id")
        high_degree_users = share(
            endpoints.groupBy("user_id")
            .agg(F.count("*").alias("rank"))
            .filter(f"rank > {degree_threshold}")
        )
        if requires_shuffle(links, high_degree_users, POPULAR_USERS_BROADCAST_BYTES):
            # Deduplicate first, since identical rows would all land in the same salt bucket.
            links = materialize(links.distinct())
        ranked_links = join_endpoints(
            links,
            high_degree_users,
            "left",
            ends=("user_id", "friend_id"),
            allowance=POPULAR_USERS_BROADCAST_BYTES,
        )
        friend_ranks_higher = (
            "(coalesce(rank_a, 0), user_id) < (coalesce(rank_b, 0), friend_id)"
        )
        neighbor_sets = (
            ranked_links.selectExpr(
                "user_id", "friend_id", f"{friend_ranks_higher} AS up"
            )
            .groupBy(F.expr("if(up, user_id, friend_id) AS lower_id"))
            .agg(
                F.expr("collect_set(if(up, friend_id, null)) AS outward"),
                F.expr("collect_set(if(up, null, user_id)) AS inward"),
            )
        )
        self.lists = materialize(
            neighbor_sets.selectExpr(
                "lower_id AS user_id",
                "array_intersect(outward, inward) AS friends",
                "array_except(outward, inward) AS listed",
                "array_except(inward, outward) AS listers",
            )
        )

    def friendships(self) -> DataFrame:
        """Return (user_a, user_b) for every friendship."""
        return self.friend_steps().selectExpr(*canonical_pair_sql("low", "mid"))

    def friend_steps(self) -> DataFrame:
        """Return (low, friends, mid): one oriented edge per friendship, with its lower-ranked endpoint's list."""
        return self.lists.selectExpr(
            "user_id AS low", "friends", "explode(friends) AS mid"
        )

    def close(self, edges: DataFrame) -> DataFrame:
        """Add `highs`, the vertices that complete a triangle with each oriented edge from `friend_steps`."""
        joined = skew_join(
            edges,
            self.lists.selectExpr("user_id AS mid", "friends AS onward"),
            ["mid"],
            "left",
        )
        high_vertices = F.expr("coalesce(array_intersect(friends, onward), array())")
        return joined.withColumn("highs", evaluate_once(high_vertices)).drop(
            "friends", "onward"
        )

    def triangles(self) -> DataFrame:
        """Return (low, mid, high) for every friendship triangle, with vertices in rank order."""
        return self.close(self.friend_steps()).selectExpr(
            "low", "mid", "explode(highs) AS high"
        )

    def common_counts(self) -> DataFrame:
        """Return (user_a, user_b, common_count) with the number of common friends for every friendship."""
        # The (low, mid) edge belongs to all its triangles; each edge to a third vertex belongs to one.
        contributions_sql = "stack(3, low, array(mid), size(highs), low, highs, 1, mid, highs, 1) AS (one, others, triangles)"
        contributions = (
            self.close(self.friend_steps())
            .selectExpr(contributions_sql)
            .selectExpr("*", "explode(others) AS other")
        )
        by_pair = contributions.selectExpr(
            *canonical_pair_sql("one", "other"), "triangles"
        ).groupBy(*PAIR_KEYS)
        return by_pair.agg(F.sum("triangles").alias("common_count"))

    def mutual_friends(self) -> DataFrame:
        """Return (user_a, user_b, friend_id) for every id that two friends both list.

        Every linked pair, reciprocal or not, also has exactly one placeholder row with a null friend_id.
        """
        link_types_sql = (
            "stack(3, friends, true, true, listed, true, false, listers, false, true)"
        )
        edges = self.lists.selectExpr(
            "*", f"{link_types_sql} AS (mids, low_lists_mid, mid_lists_low)"
        ).selectExpr(
            "* EXCEPT (user_id, mids)", "user_id AS low", "explode(mids) AS mid"
        )
        mid_adjacency = self.lists.toDF(
            "mid", "mid_friends", "mid_listed", "mid_listers"
        )
        are_friends = "low_lists_mid AND mid_lists_low"
        # Emit the placeholder row, then each vertex as the mutual friend of the other two. Null stands for `high`.
        mutual_rows_sql = f"""stack(4,
            low, mid, null, array(bigint(null)),
            low, mid, null, {_high_vertices_sql(are_friends, "friends || listed", "mid_friends || mid_listed")},
            low, null, mid, {_high_vertices_sql("low_lists_mid", "friends", "mid_friends || mid_listers")},
            mid, null, low, {_high_vertices_sql("mid_lists_low", "friends || listers", "mid_friends")}
        ) AS (one, other, shared, highs)"""
        mutual_rows = (
            skew_join(edges, mid_adjacency, ["mid"], "left")
            .selectExpr(mutual_rows_sql)
            .selectExpr("*", "explode(highs) AS high")
        )
        return mutual_rows.selectExpr(
            *canonical_pair_sql("one", "coalesce(other, high)"),
            "coalesce(shared, high) AS friend_id",
        )


def _high_vertices_sql(condition: str, low_neighbors: str, mid_neighbors: str) -> str:
    return f"if({condition} AND mid_friends IS NOT NULL, array_intersect({low_neighbors}, {mid_neighbors}), array())"
