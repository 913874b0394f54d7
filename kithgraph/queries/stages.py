"""Individual stages of the standard reports, exposed as queries for tracing data lineage.

Arrays are serialized as delimited strings so that any stage can be saved or compared as a flat table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.formats import detail_list, id_list
from kithgraph.operators import ages, links, mutual, parsing, profiles, reports
from kithgraph.operators.links import PAIR_KEYS
from kithgraph.operators.requests import (
    build_requested_mutual_rows,
    get_requested_pairs,
)
from kithgraph.plans.ordered import add_row_numbers
from kithgraph.plans.scratch import materialize
from kithgraph.queries.definitions import build_statement
from kithgraph.queries.inputs import SNAPSHOT_DATE, Inputs, resolve_output_folder
from kithgraph.queries.pairs import mutual_counts
from kithgraph.queries.text_jobs import DETAIL_PAIR
from kithgraph.sources import text

_SOURCE_COLUMNS = ("source_file", "line_no")


def _load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_adjacency(
        Inputs(spark, data_dir).table("adjacency_lines"), "drop"
    )


def _format_id_column(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, id_list(F.col(column)))


SPLIT_FIELDS_SQL = build_statement(
    """SELECT source_file, line_no, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field_text
       FROM adjacency_fields"""
)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each adjacency line on tabs into one row per field, dropping trailing empty fields."""
    split_df = parsing.split_fields(
        Inputs(spark, data_dir).table("adjacency_lines"), "line_text", "\t"
    )
    fields_df = split_df.selectExpr(
        *_SOURCE_COLUMNS, "posexplode(fields) AS (place, field_text)"
    )
    return fields_df.selectExpr(
        *_SOURCE_COLUMNS, "place + 1L AS field_no", "field_text"
    )


VALID_LINES_SQL = build_statement(
    "SELECT source_file, line_no, line_text FROM adjacency_fields WHERE len(fields) = 2"
)


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency lines that have the expected number of fields."""
    split_df = parsing.split_fields(
        Inputs(spark, data_dir).table("adjacency_lines"), "line_text", "\t"
    )
    return parsing.filter_valid_lines(split_df, parsing.ADJACENCY_FIELDS).drop("fields")


PROJECTED_PROFILES_SQL = build_statement(
    """SELECT source_file, line_no, fields[1] AS id_text, fields[2] AS user_name, fields[10] AS dob_text
       FROM profile_fields WHERE len(fields) = 10"""
)


def project_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, name and birth date used by the reports from each ten-field profile line."""
    split_df = parsing.split_fields(
        Inputs(spark, data_dir).table("profile_lines"), "line_text", ","
    )
    projected_df = parsing.project_profiles(
        parsing.filter_valid_lines(split_df, parsing.PROFILE_FIELDS)
    )
    return projected_df.selectExpr(
        *_SOURCE_COLUMNS, "user_id AS id_text", "user_name", "dob_text"
    )


TYPED_IDS_SQL = build_statement(
    "SELECT source_file, line_no, user_id, coalesce(array_to_string(friends, ','), '') AS friends FROM adjacency"
)


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ids of each valid adjacency line to integers, keeping the source file and line number."""
    return _format_id_column(_load_adjacency(spark, data_dir), "friends")


ADJACENCY_ROWS_SQL = build_statement(
    "SELECT user_id, coalesce(array_to_string(friends, ','), '') AS friends FROM adjacency"
)


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the adjacency text files into one row per valid line."""
    return _format_id_column(
        text.read_adjacency(spark, Inputs(spark, data_dir).adjacency_text(), "drop"),
        "friends",
    )


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile text files into one row per user."""
    return text.read_profiles(spark, Inputs(spark, data_dir).profile_text(), "drop")


FRIEND_EDGES_SQL = build_statement(
    "SELECT user_id, unnest(friends) AS friend_id FROM adjacency"
)


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid adjacency lines into edges, keeping duplicates and self-links."""
    return links.explode_adjacency(_load_adjacency(spark, data_dir))


MERGED_ADJACENCY_SQL = build_statement(
    "SELECT user_id, string_agg(friend_id, ',' ORDER BY friend_id) AS friends FROM text_links GROUP BY ALL"
)


def merge_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's adjacency lines into one friend list without duplicates or self-links."""
    return _format_id_column(
        links.merge_adjacency(_load_adjacency(spark, data_dir)), "friends"
    )


LATEST_PROFILES_SQL = build_statement(
    "SELECT user_id, user_name, dob_text FROM profiles"
)


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each user."""
    return Inputs(spark, data_dir).profiles()


BIRTH_DATES_SQL = build_statement("SELECT user_id, dob_text, dob FROM profiles")


def parse_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw and parsed birth date."""
    return profiles.parse_birth_dates(Inputs(spark, data_dir).profiles()).drop(
        "user_name"
    )


WANTED_PAIRS_SQL = build_statement(
    "SELECT * FROM pairs SEMI JOIN requested USING (user_a, user_b)"
)


def filter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend pairs that appear in at least one request."""
    inputs = Inputs(spark, data_dir)
    requested_df = inputs.table("pair_requests").selectExpr(
        "user_id AS user_a", "other_id AS user_b"
    )
    return links.filter_pairs(
        links.build_friend_pairs(inputs.raw_links()), requested_df
    )


SELECTED_PAIR_SQL = build_statement(
    "SELECT * FROM text_pairs WHERE user_a = 0 AND user_b = 1"
)


def select_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pair used by the details report in the full adjacency export."""
    return links.select_pair(_load_adjacency(spark, data_dir), *DETAIL_PAIR)


COMPARED_LISTS_SQL = build_statement(
    """SELECT user_a, user_b, s.friend_id, l.friend_id IS NOT NULL AS in_both
       FROM sides JOIN links s ON s.user_id = shorter
       LEFT JOIN links l ON l.user_id = longer AND l.friend_id = s.friend_id""",
    sizes="SELECT user_id, count(*) AS n FROM links GROUP BY ALL",
    sides="""SELECT user_a, user_b, if(a.n <= b.n, user_a, user_b) AS shorter, if(a.n <= b.n, user_b, user_a) AS longer
             FROM requested JOIN sizes a ON a.user_id = user_a JOIN sizes b ON b.user_id = user_b""",
)


def pair_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested pair, flag whether each entry of the shorter friend list is also in the longer one."""
    inputs = Inputs(spark, data_dir)
    return mutual.compare_friend_lists(
        get_requested_pairs(inputs.table("pair_requests")), inputs.stored_links()
    )


EXPORTED_MUTUAL_FRIENDS_SQL = build_statement(
    "SELECT user_a, user_b, mutual_friends FROM text_pair_lists"
)


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of every pair in the adjacency export."""
    edges_df = links.explode_adjacency(
        materialize(_load_adjacency(spark, data_dir).drop(*_SOURCE_COLUMNS))
    )
    return _format_id_column(
        mutual.mutual_friends(mutual.build_mutual_rows(edges_df)), "mutual_friends"
    )


TIED_TOP_PAIRS_SQL = build_statement(
    "SELECT user_a, user_b, mutual_count FROM pair_lists QUALIFY mutual_count = max(mutual_count) OVER ()"
)


def top_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the link table with the most mutual friends, including ties."""
    return mutual.get_top_pairs_with_ties(materialize(mutual_counts(spark, data_dir)))


def read_pair_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the link table's mutual-friend counts as text and read them back."""
    output = resolve_output_folder(spark, output)
    text.write_result(reports.format_counts(mutual_counts(spark, data_dir)), output)
    return text.read_pair_counts(spark, output)


def _load_requested_rows(inputs: Inputs) -> DataFrame:
    return build_requested_mutual_rows(
        inputs.table("pair_requests"), inputs.stored_links()
    )


def _load_requested_details(inputs: Inputs) -> DataFrame:
    return mutual.collect_details(
        mutual.join_profiles(_load_requested_rows(inputs), inputs.profiles())
    )


COLLECTED_DETAILS_SQL = build_statement(
    """SELECT user_a, user_b, mutual_friends AS friend_ids, details[2:-2] AS details
       FROM requested JOIN pair_lists USING (user_a, user_b) JOIN pair_details USING (user_a, user_b)"""
)


def collect_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the mutual friends' ids and profiles for each requested pair that is linked."""
    details_df = _load_requested_details(Inputs(spark, data_dir))
    return details_df.select(
        *PAIR_KEYS,
        id_list(F.col("details.friend_id")).alias("friend_ids"),
        detail_list(F.col("details")).alias("details")
    )


MUTUAL_FRIEND_LINES_SQL = build_statement(
    """SELECT user_a || ',' || user_b AS key, mutual_friends AS value
       FROM requested JOIN pair_lists USING (user_a, user_b)"""
)


def format_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the mutual friends as a key-value row for each requested pair that is linked."""
    return reports.format_mutual_friends(
        mutual.mutual_friends(_load_requested_rows(Inputs(spark, data_dir)))
    )


DETAIL_LINES_SQL = build_statement(
    "SELECT user_a || ',' || user_b AS key, details AS value FROM requested JOIN pair_details USING (user_a, user_b)"
)


def format_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the mutual-friend details as a key-value row for each requested pair that is linked."""
    return reports.format_details(_load_requested_details(Inputs(spark, data_dir)))


FRIEND_AGES_SQL = build_statement("SELECT user_id, friend_id, age FROM aged_links")


def friend_ages(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Add the friend's age to each link."""
    inputs = Inputs(spark, data_dir)
    return ages.add_friend_ages(inputs.links(), inputs.ages(as_of))


def max_age_by_user(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the maximum friend age per user from the link and profile tables."""
    return ages.compute_max_age_by_user(friend_ages(spark, data_dir, as_of))


SORTED_AGE_LINES_SQL = build_statement(
    """SELECT user_id::TEXT AS key, concat(max_friend_age) AS value, row_number() OVER (ORDER BY key) AS line_pos
       FROM max_ages"""
)


def sort_by_text_key(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the maximum friend age lines sorted by text key, with their expected line positions."""
    lines_df = reports.format_max_ages(max_age_by_user(spark, data_dir, as_of))
    return text.sort_by_text_key(add_row_numbers(lines_df, [], ["key"], "line_pos"))


def write_result(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the maximum friend age report and read it back with the actual line positions."""
    output = resolve_output_folder(spark, output)
    text.write_result(
        reports.format_max_ages(max_age_by_user(spark, data_dir, as_of)), output
    )
    return text.read_result(spark, output, numbered=True)
