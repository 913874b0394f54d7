"""Queries on user pairs and their mutual friends."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import as_of, history, links, matching, mutual, requests
from kithgraph.queries.definitions import build_statement
from kithgraph.queries.inputs import Inputs, resolve_output_folder
from kithgraph.sources.tables import write_table

FRIEND_PAIRS_SQL = build_statement("SELECT * FROM pairs")


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate directed links into undirected pairs, flagging those that are reciprocal."""
    return links.build_friend_pairs(Inputs(spark, data_dir).raw_links())


MUTUAL_COUNTS_SQL = build_statement(
    "SELECT user_a, user_b, mutual_count FROM pair_lists"
)


def mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual friends of every pair, including pairs with none."""
    return mutual.count_mutual_friends(
        mutual.build_mutual_rows(Inputs(spark, data_dir).raw_links())
    )


TOP_PAIRS_SQL = build_statement(
    """SELECT row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS pair_rank, user_a, user_b, mutual_count
       FROM pair_lists QUALIFY pair_rank <= 10"""
)


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pairs with the most mutual friends."""
    return mutual.get_top_pairs(mutual_counts(spark, data_dir))


MUTUAL_COUNT_DISTRIBUTION_SQL = build_statement(
    """SELECT mutual_count, count(*) AS pair_count,
              sum(count(*)) OVER (ORDER BY mutual_count) / sum(count(*)) OVER () AS share_at_most
       FROM pair_lists GROUP BY mutual_count"""
)


def mutual_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of mutual friend counts across pairs."""
    return mutual.compute_count_distribution(mutual_counts(spark, data_dir))


MUTUAL_FRIENDS_ALL_PAIRS_SQL = build_statement(
    "SELECT user_a, user_b, mutual_friends, mutual_count FROM pair_lists"
)


def mutual_friends_all_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the table of every pair's mutual friends."""
    mutual_lists = mutual.format_mutual_friend_lists(
        mutual.build_mutual_rows(Inputs(spark, data_dir).raw_links())
    )
    return write_table(mutual_lists, resolve_output_folder(spark, output))


MUTUAL_FRIEND_PROFILES_SQL = build_statement(
    """SELECT user_a, user_b, friend_id, user_name, dob_text
       FROM pairs LEFT JOIN mutuals USING (user_a, user_b) LEFT JOIN profiles ON user_id = friend_id"""
)


def mutual_friend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and birth date of each mutual friend of every pair."""
    inputs = Inputs(spark, data_dir)
    return mutual.get_mutual_friend_profiles(
        mutual.build_mutual_rows(inputs.raw_links()), inputs.profiles()
    )


REQUESTED_MUTUAL_FRIENDS_SQL = build_statement(
    "SELECT user_a, user_b, mutual_friends FROM requested JOIN pair_lists USING (user_a, user_b)"
)


def requested_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of every requested pair that is linked."""
    inputs = Inputs(spark, data_dir)
    mutual_rows = requests.build_requested_mutual_rows(
        inputs.table("pair_requests"), inputs.stored_links()
    )
    return mutual.format_mutual_friend_lists(mutual_rows).drop("mutual_count")


REQUESTED_MUTUAL_DETAILS_SQL = build_statement(
    "SELECT * FROM requested JOIN pair_details USING (user_a, user_b)"
)


def requested_mutual_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mutual friends' names and birth dates for every requested pair that is linked."""
    inputs = Inputs(spark, data_dir)
    mutual_rows = requests.build_requested_mutual_rows(
        inputs.table("pair_requests"), inputs.stored_links()
    )
    return mutual.format_detail_lists(
        mutual.join_profiles(mutual_rows, inputs.profiles())
    )


REQUESTED_PAIR_SCORES_SQL = build_statement(
    """SELECT user_a, user_b, (user_a, user_b) IN (SELECT (user_id, friend_id) FROM ties) AS are_friends,
              coalesce(n, 0) AS common_count, coalesce(n / (a.friend_count + b.friend_count - n), 0) AS jaccard,
              coalesce(rarity, 0) AS adamic_adar
       FROM requested LEFT JOIN shared USING (user_a, user_b)
       LEFT JOIN degrees a ON a.user_id = user_a LEFT JOIN degrees b ON b.user_id = user_b""",
    shared="""SELECT user_a, user_b, count(*) AS n, sum(1 / ln(friend_count)) AS rarity
              FROM requested JOIN ties b ON b.user_id = user_b
              JOIN ties a ON a.user_id = user_a AND a.friend_id = b.friend_id
              JOIN degrees d ON d.user_id = a.friend_id GROUP BY ALL""",
)


def requested_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested pair by common friend count, Jaccard similarity and Adamic-Adar index."""
    inputs = Inputs(spark, data_dir)
    return requests.score_pairs(
        requests.get_requested_pairs(inputs.table("pair_requests")), inputs.network()
    )


REQUESTED_PAIR_DISTANCE_SQL = build_statement(
    """SELECT user_a, user_b, hops::BIGINT AS hops, via_id FROM requested LEFT JOIN walks USING (user_a, user_b)
       QUALIFY row_number() OVER (PARTITION BY user_a, user_b ORDER BY hops, via_id) = 1""",
    lasts="SELECT user_a, user_b, friend_id AS last_id FROM requested JOIN ties ON user_id = user_b",
    two_steps="""SELECT a.user_id AS user_a, b.user_id AS last_id, min(friend_id) AS via_id
                 FROM ties a JOIN ties b USING (friend_id)
                 SEMI JOIN lasts l ON l.user_a = a.user_id AND l.last_id = b.user_id GROUP BY ALL""",
    walks="""SELECT user_id AS user_a, friend_id AS user_b, 1 AS hops, NULL AS via_id FROM ties
             UNION ALL
             SELECT user_a, user_b, 2, last_id FROM lasts JOIN ties ON user_id = user_a AND friend_id = last_id
             UNION ALL
             SELECT user_a, user_b, 3, via_id FROM lasts JOIN two_steps USING (user_a, last_id)""",
)


def requested_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested pair's distance, up to three hops, and the first intermediate user, if any."""
    inputs = Inputs(spark, data_dir)
    return requests.compute_pair_distances(
        requests.get_requested_pairs(inputs.table("pair_requests")), inputs.network()
    )


MUTUAL_COUNTS_AS_OF_SQL = build_statement(
    """SELECT request_id, count(*) FILTER (friend_id IN (user_id, other_id)) = 2 AS reciprocal,
              count(*) FILTER (owners = 2) AS common_count
       FROM asked
       LEFT JOIN (SELECT request_id, friend_id, count(*) AS owners FROM standing GROUP BY ALL) USING (request_id)
       GROUP BY ALL""",
    asked="SELECT DISTINCT * FROM pair_requests WHERE user_id <> other_id AND requested_at IS NOT NULL",
    standing="""SELECT request_id, friend_id
                FROM (SELECT request_id, requested_at, unnest([user_id, other_id]) AS user_id FROM asked)
                JOIN link_events USING (user_id) WHERE coalesce(changed_at <= requested_at, true)
                GROUP BY request_id, user_id, friend_id
                HAVING first(present ORDER BY changed_at DESC NULLS LAST, change_id DESC)""",
)


def mutual_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutual friends for each request, using the friend lists as of the request time."""
    inputs = Inputs(spark, data_dir)
    link_history = history.build_link_history(
        inputs.raw_links(), inputs.table("link_changes")
    )
    return as_of.count_mutual_friends_as_of(inputs.table("pair_requests"), link_history)


CLOSURE_BY_MUTUAL_COUNT_SQL = build_statement(
    """SELECT common_count, count(*) AS pair_count, count(*) FILTER (linked) AS linked_count,
              avg(linked::INT) AS linked_share
       FROM strangers GROUP BY ALL""",
    added="SELECT (least(user_id, friend_id), greatest(user_id, friend_id)) FROM changes WHERE change_kind = 'add'",
    strangers="""SELECT count(a.friend_id) AS common_count, (user_a, user_b) IN (FROM added) AS linked
                 FROM (FROM requested EXCEPT SELECT user_a, user_b FROM pairs)
                 LEFT JOIN links b ON b.user_id = user_b
                 LEFT JOIN links a ON a.user_id = user_a AND a.friend_id = b.friend_id
                 GROUP BY user_a, user_b""",
)


def closure_by_mutual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triadic closure: the share of unlinked requested pairs that later link, by mutual friend count."""
    inputs = Inputs(spark, data_dir)
    pair_requests = inputs.table("pair_requests")
    link_changes = inputs.table("link_changes")
    return requests.compute_closure_by_mutual_count(
        pair_requests, inputs.stored_links(), link_changes
    )


FRIEND_SUGGESTIONS_SQL = build_statement("SELECT * FROM suggestions")


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten non-friends for each user, ranked by mutual friend count."""
    return matching.suggest_friends(Inputs(spark, data_dir).network())


DUPLICATE_ACCOUNTS_SQL = build_statement(
    """SELECT a.user_id AS user_a, b.user_id AS user_b, dob, count(*) AS common_count
       FROM named a JOIN named b USING (name, dob, friend_id)
       WHERE a.user_id < b.user_id AND name <> '' GROUP BY ALL HAVING common_count >= 2""",
    named="SELECT user_id, friend_id, lower(trim(user_name, ' ')) AS name, dob FROM profiles JOIN ties USING (user_id)",
)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts: pairs with the same name and birth date that have mutual friends."""
    inputs = Inputs(spark, data_dir)
    return matching.find_duplicate_accounts(inputs.network(), inputs.profiles())


SIMILAR_LISTS_SQL = build_statement(
    """SELECT user_a, user_b, common_count / (a.friend_count + b.friend_count - common_count) AS jaccard
       FROM friend_overlaps JOIN degrees a ON a.user_id = user_a JOIN degrees b ON b.user_id = user_b
       WHERE user_a < user_b AND least(a.friend_count, b.friend_count) >= 5 AND jaccard >= 0.5"""
)


def approx_similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose friend lists have high Jaccard similarity, such as cloned or secondary accounts."""
    return matching.find_similar_lists(Inputs(spark, data_dir).network())
