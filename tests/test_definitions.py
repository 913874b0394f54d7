"""Check every query that can be expressed in SQL against its reference SQL."""

import random

import pytest

from kithgraph.operators.matching import build_suggestion_evidence
from kithgraph.operators.network import Network
from kithgraph.queries import network, pairs, people, stages, streams, text_jobs, upkeep
from tests.helpers import assert_matches_sql, make_df, write_tables
from tests.networks import make_bidirectional_links, generate_varied_links

SQL_BY_QUERY = {
    text_jobs.mutual_friends_for_pairs: text_jobs.MUTUAL_FRIENDS_FOR_PAIRS_SQL,
    text_jobs.max_mutual_pairs: text_jobs.MAX_MUTUAL_PAIRS_SQL,
    text_jobs.mutual_friend_details: text_jobs.MUTUAL_FRIEND_DETAILS_SQL,
    text_jobs.max_friend_age: text_jobs.MAX_FRIEND_AGE_SQL,
    text_jobs.pair_counts_export: text_jobs.PAIR_COUNTS_EXPORT_SQL,
    text_jobs.all_reports_run: text_jobs.ALL_REPORTS_SQL,
    text_jobs.load_adjacency: text_jobs.LOADED_LINKS_SQL,
    text_jobs.load_profiles: text_jobs.LOADED_PROFILES_SQL,
    text_jobs.rejected_lines: text_jobs.REJECTED_LINES_SQL,
    text_jobs.adjacency_export: text_jobs.ADJACENCY_EXPORT_SQL,
    text_jobs.adjacency_export_in_pieces: text_jobs.ADJACENCY_PIECES_SQL,
    pairs.friend_pairs: pairs.FRIEND_PAIRS_SQL,
    pairs.mutual_counts: pairs.MUTUAL_COUNTS_SQL,
    pairs.top_pairs: pairs.TOP_PAIRS_SQL,
    pairs.mutual_count_distribution: pairs.MUTUAL_COUNT_DISTRIBUTION_SQL,
    pairs.mutual_friends_all_pairs: pairs.MUTUAL_FRIENDS_ALL_PAIRS_SQL,
    pairs.mutual_friend_profiles: pairs.MUTUAL_FRIEND_PROFILES_SQL,
    pairs.requested_mutual_friends: pairs.REQUESTED_MUTUAL_FRIENDS_SQL,
    pairs.requested_mutual_details: pairs.REQUESTED_MUTUAL_DETAILS_SQL,
    pairs.requested_pair_scores: pairs.REQUESTED_PAIR_SCORES_SQL,
    pairs.requested_pair_distance: pairs.REQUESTED_PAIR_DISTANCE_SQL,
    pairs.mutual_counts_as_of: pairs.MUTUAL_COUNTS_AS_OF_SQL,
    pairs.closure_by_mutual_count: pairs.CLOSURE_BY_MUTUAL_COUNT_SQL,
    pairs.friend_suggestions: pairs.FRIEND_SUGGESTIONS_SQL,
    pairs.duplicate_accounts: pairs.DUPLICATE_ACCOUNTS_SQL,
    pairs.approx_similar_lists: pairs.SIMILAR_LISTS_SQL,
    people.user_ages: people.USER_AGES_SQL,
    people.friend_details: people.FRIEND_DETAILS_SQL,
    people.missing_profiles: people.MISSING_PROFILES_SQL,
    people.oldest_friends: people.OLDEST_FRIENDS_SQL,
    people.friend_age_stats: people.FRIEND_AGE_STATS_SQL,
    people.top_users_by_friend_age: people.TOP_USERS_BY_FRIEND_AGE_SQL,
    people.oldest_mutual_friend: people.OLDEST_MUTUAL_FRIEND_SQL,
    people.age_mixing: people.AGE_MIXING_SQL,
    people.friend_birthdays: people.FRIEND_BIRTHDAYS_SQL,
    people.approx_friend_age_quantiles: people.FRIEND_AGE_QUANTILES_SQL,
    upkeep.graph_audit: upkeep.GRAPH_AUDIT_SQL,
    upkeep.profile_history: upkeep.PROFILE_HISTORY_SQL,
    upkeep.link_history: upkeep.LINK_HISTORY_SQL,
    upkeep.snapshot_diff: upkeep.SNAPSHOT_DIFF_SQL,
    upkeep.links_merge: upkeep.MERGED_LINKS_SQL,
    upkeep.friend_lists_upsert: upkeep.UPSERTED_LISTS_SQL,
    upkeep.profiles_upsert: upkeep.UPSERTED_PROFILES_SQL,
    upkeep.mutual_counts_refresh: upkeep.MOVED_MUTUAL_COUNTS_SQL,
    upkeep.max_friend_age_refresh: upkeep.MOVED_MAX_FRIEND_AGES_SQL,
    upkeep.friend_suggestions_refresh: upkeep.MOVED_SUGGESTIONS_SQL,
    upkeep.account_erasure: upkeep.ERASURE_LOSSES_SQL,
    streams.stream_adjacency_ingest: streams.INGESTED_LISTS_SQL,
    streams.stream_latest_profiles: streams.LATEST_RECORDS_SQL,
    streams.stream_friend_counts: streams.CURRENT_FRIEND_COUNTS_SQL,
    streams.stream_daily_changes: streams.DAILY_CHANGES_SQL,
    streams.stream_pair_answers: streams.PAIR_ANSWERS_SQL,
    streams.stream_max_friend_age: streams.CURRENT_MAX_FRIEND_AGES_SQL,
    streams.stream_mutual_counts: streams.CURRENT_MUTUAL_COUNTS_SQL,
    streams.stream_returned_adds: streams.RETURNED_ADDS_SQL,
    streams.stream_add_bursts: streams.ADD_BURSTS_SQL,
    streams.stream_list_deltas: streams.LIST_DELTAS_SQL,
    network.closest_friends: network.CLOSEST_FRIENDS_SQL,
    network.clustering_by_user: network.CLUSTERING_BY_USER_SQL,
    network.degree_distribution: network.DEGREE_DISTRIBUTION_SQL,
    network.graph_summary: network.GRAPH_SUMMARY_SQL,
    stages.split_fields: stages.SPLIT_FIELDS_SQL,
    stages.valid_lines: stages.VALID_LINES_SQL,
    stages.project_profiles: stages.PROJECTED_PROFILES_SQL,
    stages.cast_ids: stages.TYPED_IDS_SQL,
    stages.read_adjacency: stages.ADJACENCY_ROWS_SQL,
    stages.read_profiles: text_jobs.LOADED_PROFILES_SQL,
    stages.friend_edges: stages.FRIEND_EDGES_SQL,
    stages.merge_adjacency: stages.MERGED_ADJACENCY_SQL,
    stages.latest_profiles: stages.LATEST_PROFILES_SQL,
    stages.parse_birth_dates: stages.BIRTH_DATES_SQL,
    stages.filter_pairs: stages.WANTED_PAIRS_SQL,
    stages.select_pair: stages.SELECTED_PAIR_SQL,
    stages.pair_friend_lists: stages.COMPARED_LISTS_SQL,
    stages.mutual_friends: stages.EXPORTED_MUTUAL_FRIENDS_SQL,
    stages.top_with_ties: stages.TIED_TOP_PAIRS_SQL,
    stages.read_pair_counts: pairs.MUTUAL_COUNTS_SQL,
    stages.collect_details: stages.COLLECTED_DETAILS_SQL,
    stages.format_mutual_friends: stages.MUTUAL_FRIEND_LINES_SQL,
    stages.format_details: stages.DETAIL_LINES_SQL,
    stages.friend_ages: stages.FRIEND_AGES_SQL,
    stages.max_age_by_user: streams.CURRENT_MAX_FRIEND_AGES_SQL,
    stages.sort_by_text_key: stages.SORTED_AGE_LINES_SQL,
    stages.write_result: stages.SORTED_AGE_LINES_SQL,
}

# Together, these queries cover every kind of skew-handling code path.
ALWAYS_RUN_SKEW_QUERIES = {
    text_jobs.max_friend_age,
    pairs.mutual_friends_all_pairs,
    pairs.requested_pair_scores,
    pairs.friend_suggestions,
    upkeep.link_history,
}


def _make_query_params(always):
    return [
        pytest.param(
            query,
            id=query.__name__,
            marks=() if query in always else pytest.mark.thorough,
        )
        for query in SQL_BY_QUERY
    ]


@pytest.mark.parametrize("query", _make_query_params(always=SQL_BY_QUERY))
def test_matches_sql_on_edge_case_rows(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@pytest.mark.parametrize("query", _make_query_params(always=ALWAYS_RUN_SKEW_QUERIES))
def test_matches_sql_with_hot_keys_split(spark, odd_dir, crowded, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@pytest.mark.parametrize(
    "query", _make_query_params(always={upkeep.graph_audit, network.graph_summary})
)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)


def test_suggestions_match_sql_with_many_identical_friend_lists(
    spark, tmp_path, any_size
):
    duplicate_account_links = make_bidirectional_links(
        (account, friend)
        for account in range(20, 60)
        for friend in [*range(9), 100, 101]
    )
    data_dir = write_tables(
        tmp_path, friend_links=generate_varied_links() + duplicate_account_links
    )
    assert_matches_sql(
        pairs.friend_suggestions(spark, data_dir),
        pairs.FRIEND_SUGGESTIONS_SQL,
        data_dir,
    )


def _generate_hub_links(
    num_hubs: int, num_followers: int, share: float = 1.0
) -> list[tuple[int, int]]:
    """Link each follower to each hub with probability `share`, and to one friend unique to that follower."""
    rng = random.Random(num_hubs)
    followers = range(1000, 1000 + num_followers)
    hub_edges = [
        (hub, follower)
        for hub in range(num_hubs)
        for follower in followers
        if rng.random() < share
    ]
    return make_bidirectional_links(
        hub_edges + [(follower, -follower) for follower in followers]
    )


def test_suggestions_match_sql_with_many_shared_hubs(spark, tmp_path, both_sizes):
    links = (
        _generate_hub_links(12, 40)
        + _generate_hub_links(12, 200, share=0.6)
        + make_bidirectional_links((1000 + n % 7, 1007 + n) for n in range(150))
    )
    data_dir = write_tables(tmp_path, friend_links=links)
    assert_matches_sql(
        pairs.friend_suggestions(spark, data_dir),
        pairs.FRIEND_SUGGESTIONS_SQL,
        data_dir,
    )


@pytest.mark.parametrize("hubs", [7, 12])
def test_pair_row_count_scales_linearly_with_followers(spark, hubs):
    networks = (
        Network(
            make_df(spark, "friend_links", _generate_hub_links(hubs, num_followers))
        )
        for num_followers in (200, 400)
    )
    small_count, large_count = (
        build_suggestion_evidence(hub_network, count=10, min_common=2).count()
        for hub_network in networks
    )
    assert large_count < 2.02 * small_count
