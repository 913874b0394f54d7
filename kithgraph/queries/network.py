"""Graph structure queries over the whole network: exact metrics first, then approximations."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.graph import (
    cohesion,
    communities,
    components,
    distances,
    estimates,
    ranking,
)
from kithgraph.operators import structure
from kithgraph.operators.links import friendships
from kithgraph.queries.definitions import build_statement
from kithgraph.queries.inputs import Inputs

CLOSEST_FRIENDS_SQL = build_statement(
    """SELECT * FROM (SELECT user_a AS user_id, user_b AS friend_id, common_count FROM friendships
                      UNION ALL SELECT user_b, user_a, common_count FROM friendships)
       WHERE common_count > 0 QUALIFY common_count = max(common_count) OVER (PARTITION BY user_id)"""
)


def closest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the friends with whom each user has the most mutual friends."""
    return structure.find_closest_friends(Inputs(spark, data_dir).upward_lists())


CLUSTERING_BY_USER_SQL = build_statement(
    """SELECT user_id, count(*) AS friend_count, sum(common_count)::BIGINT // 2 AS triangle_count,
              sum(common_count) / nullif(count(*) * (count(*) - 1), 0) AS clustering
       FROM (SELECT unnest([user_a, user_b]) AS user_id, common_count FROM friendships) GROUP BY ALL"""
)


def clustering_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's local clustering coefficient."""
    return structure.compute_clustering_by_user(Inputs(spark, data_dir).upward_lists())


DEGREE_DISTRIBUTION_SQL = build_statement(
    """SELECT friend_count, count(*) AS user_count, avg(friend_mean) AS mean_friend_degree,
              count(*) FILTER (friend_mean > friend_count) AS outnumbered_count
       FROM (SELECT count(*) AS friend_count, avg(d.friend_count) AS friend_mean
             FROM ties t JOIN degrees d ON d.user_id = friend_id GROUP BY t.user_id)
       GROUP BY ALL"""
)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count and average neighbor degree for each degree."""
    return structure.compute_degree_distribution(Inputs(spark, data_dir).network())


GRAPH_SUMMARY_SQL = build_statement(
    """SELECT count(*) AS user_count, (SELECT count(*) FROM friendships) AS friendship_count,
              coalesce(max(friend_count), 0) AS max_friend_count,
              (SELECT corners // 3 FROM closed) AS triangle_count,
              (SELECT corners FROM closed) / nullif(sum(friend_count * (friend_count - 1) / 2), 0) AS transitivity,
              (SELECT nullif(corr(a.friend_count, b.friend_count), 'nan'::DOUBLE)
               FROM ties t JOIN degrees a USING (user_id) JOIN degrees b ON b.user_id = t.friend_id
              ) AS degree_correlation
       FROM degrees""",
    closed="SELECT coalesce(sum(common_count), 0)::BIGINT AS corners FROM friendships",
)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph's size, triangle count, transitivity and degree assortativity."""
    return structure.summarize_graph(Inputs(spark, data_dir).upward_lists())


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return components.find_friend_components(
        friendships(Inputs(spark, data_dir).raw_links())
    )


def ego_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's friends into circles: the connected components of the subgraph they induce."""
    return components.find_ego_circles(Inputs(spark, data_dir).upward_lists())


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's shortest-path distance and next hop to the highest-degree user."""
    return distances.degrees_of_separation(Inputs(spark, data_dir).network())


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's influence as PageRank over the directed friend links."""
    return ranking.compute_pagerank(Inputs(spark, data_dir).stored_links())


def trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate trust from accounts reviewed as genuine to identify poorly connected accounts."""
    inputs = Inputs(spark, data_dir)
    return ranking.compute_trust_rank(inputs.network(), inputs.verdicts())


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the k-core decomposition."""
    return cohesion.compute_core_numbers(Inputs(spark, data_dir).network())


def cohesive_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-truss in which every friendship has at least three mutual friends within the truss."""
    return cohesion.find_truss_edges(Inputs(spark, data_dir).upward_lists())


def maximal_friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all maximal cliques of five or more users."""
    return cohesion.find_maximal_cliques(Inputs(spark, data_dir).network())


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities using label propagation."""
    return communities.detect_label_communities(Inputs(spark, data_dir).network())


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect connected communities by optimizing modularity."""
    return communities.detect_modularity_communities(Inputs(spark, data_dir).network())


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count, which predicts the size of the all-pairs table before it is built."""
    return estimates.estimate_triangle_count(Inputs(spark, data_dir).upward_lists())


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users within two hops of each user."""
    return estimates.estimate_two_hop_reach(Inputs(spark, data_dir).network())


def approx_tie_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each friendship's tie strength as the neighborhood overlap of its two users."""
    return estimates.estimate_tie_strength(Inputs(spark, data_dir).network())


def approx_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of user pairs within each distance from one to six hops."""
    return estimates.estimate_distance_profile(Inputs(spark, data_dir).network())


def approx_most_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 100 users by in-degree, the number of friend lists they appear on."""
    return estimates.estimate_most_listed(Inputs(spark, data_dir).raw_links())


def approx_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's harmonic closeness centrality."""
    return distances.harmonic_closeness(Inputs(spark, data_dir).network())


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users' betweenness centrality."""
    return distances.betweenness(Inputs(spark, data_dir).network())
