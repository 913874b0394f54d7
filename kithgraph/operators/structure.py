"""Clustering and degree statistics for the friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.links import symmetrize_pairs
from kithgraph.operators.network import Network
from kithgraph.operators.triangles import OrientedAdjacency
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import skew_join, join_endpoints


def find_closest_friends(adjacency: OrientedAdjacency) -> DataFrame:
    """Return (user_id, friend_id, common_count) for each user's friends with the most friends in common."""
    link_counts = symmetrize_pairs(
        materialize(adjacency.common_counts().filter("common_count > 0")),
        "common_count",
    )
    max_counts = link_counts.groupBy("user_id").agg(
        F.max("common_count").alias("common_count")
    )
    return skew_join(
        link_counts, max_counts, ["user_id", "common_count"], "left_semi"
    ).select(*link_counts.columns)


def compute_clustering_by_user(adjacency: OrientedAdjacency) -> DataFrame:
    """Compute each user's friend_count, triangle_count and local clustering coefficient."""
    # An edge contributes one friend and all its triangles to both endpoints, and one triangle to each third vertex.
    contributions_sql = "stack(2, array(low, mid), 1, size(highs), highs, 0, 1) AS (users, friends, triangles)"
    contributions = (
        adjacency.close(adjacency.friend_steps())
        .selectExpr(contributions_sql)
        .selectExpr("*", "explode(users) AS user_id")
    )
    user_counts = contributions.groupBy("user_id").agg(
        F.sum("friends").alias("friend_count"),
        F.sum("triangles").alias("triangle_count"),
    )
    return user_counts.selectExpr(
        "*",
        "try_divide(triangle_count, friend_count / 2 * (friend_count - 1)) AS clustering",
    )


def compute_degree_distribution(network: Network) -> DataFrame:
    """Compute per degree the user count, mean friend degree and number of users below their friends' mean."""
    user_degrees = (
        skew_join(
            network.links, network.counts.toDF("friend_id", "popularity"), ["friend_id"]
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("friend_count"), F.avg("popularity").alias("friend_mean")
        )
    )
    return user_degrees.groupBy("friend_count").agg(
        F.expr("count(*) AS user_count"),
        F.expr("avg(friend_mean) AS mean_friend_degree"),
        F.expr("count_if(friend_mean > friend_count) AS outnumbered_count"),
    )


def summarize_graph(adjacency: OrientedAdjacency) -> DataFrame:
    """Return one row with user, friendship and triangle counts, max degree, transitivity and degree correlation."""
    user_stats = materialize(compute_clustering_by_user(adjacency))
    endpoint_degrees = join_endpoints(
        adjacency.friendships(), user_stats.select("user_id", "friend_count")
    ).selectExpr(
        "stack(2, friend_count_a, friend_count_b, friend_count_b, friend_count_a) AS (own, other)"
    )
    # Both columns have the same variance because each friendship appears in both directions.
    correlation = endpoint_degrees.selectExpr(
        "if(min(own) < max(own), covar_pop(own, other) / var_pop(own), null)"
    )
    summary = user_stats.selectExpr(
        "count(*) AS user_count",
        "coalesce(sum(friend_count) div 2, 0) AS friendship_count",
        "coalesce(max(friend_count), 0) AS max_friend_count",
        "coalesce(sum(triangle_count) div 3, 0) AS triangle_count",
        "try_divide(sum(triangle_count), sum(friend_count / 2 * (friend_count - 1))) AS transitivity",
    )
    return summary.withColumn("degree_correlation", correlation.scalar())
