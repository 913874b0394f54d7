"""Jobs that run on the archived text exports. Lines with an invalid id are skipped."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kithgraph.jobs import loads, reports
from kithgraph.operators.reports import DEFAULT_PAIRS
from kithgraph.plans.ordered import add_row_numbers
from kithgraph.queries.definitions import build_statement
from kithgraph.queries.inputs import SNAPSHOT_DATE, Inputs, resolve_output_folder
from kithgraph.sources.text import read_pair_counts, read_result

DETAIL_PAIR = (1, 0)

_PAIR_FROM_KEY_SQL = (
    "bigint(split_part(key, ',', 1)) AS user_a",
    "bigint(split_part(key, ',', 2)) AS user_b",
)
_ID_COUNT_SQL = "bigint(length(value) - length(replace(value, ',')) + 1)"

MUTUAL_FRIENDS_FOR_PAIRS_SQL = build_statement(
    f"SELECT user_a, user_b, mutual_friends FROM text_pair_lists WHERE (user_a, user_b) IN {DEFAULT_PAIRS}"
)


def mutual_friends_for_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mutual-friends report for the default pairs and read it back."""
    output = resolve_output_folder(spark, output)
    reports.run_mutual_friends(
        spark, Inputs(spark, data_dir).adjacency_text(), output, on_error="drop"
    )
    return read_result(spark, output).selectExpr(
        *_PAIR_FROM_KEY_SQL, "value AS mutual_friends"
    )


MAX_MUTUAL_PAIRS_SQL = build_statement(
    "SELECT user_a, user_b, mutual_count FROM text_pair_lists QUALIFY mutual_count = max(mutual_count) OVER ()"
)


def max_mutual_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every pair's mutual-friend count, then return all pairs tied for the maximum."""
    output = resolve_output_folder(spark, output)
    adjacency_path = Inputs(spark, data_dir).adjacency_text()
    reports.run_max_mutual_pairs(
        spark, adjacency_path, f"{output}/counts", f"{output}/result", on_error="drop"
    )
    return read_pair_counts(spark, f"{output}/result")


MUTUAL_FRIEND_DETAILS_SQL = build_statement(
    "SELECT * FROM text_pair_details WHERE user_a = 0 AND user_b = 1"
)


def mutual_friend_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of the names and birth dates of one pair's mutual friends and read it back."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    paths = inputs.adjacency_text(), inputs.profile_text()
    reports.run_mutual_friend_details(
        spark, *paths, *DETAIL_PAIR, output, on_error="drop"
    )
    return read_result(spark, output).selectExpr(
        *_PAIR_FROM_KEY_SQL, "value AS details"
    )


MAX_FRIEND_AGE_SQL = build_statement("SELECT * FROM text_max_ages")


def max_friend_age(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write a report of the maximum friend age per user and read it back."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    reports.run_max_friend_age(
        spark,
        inputs.adjacency_text(),
        inputs.profile_text(),
        output,
        as_of,
        on_error="drop",
    )
    lines_df = read_result(spark, output)
    return lines_df.selectExpr(
        "bigint(key) AS user_id", "bigint(nullif(value, '')) AS max_friend_age"
    )


PAIR_COUNTS_EXPORT_SQL = build_statement(
    """SELECT user_a, user_b, mutual_count, row_number() OVER (ORDER BY user_a || ',' || user_b) AS line_pos
       FROM text_pair_lists"""
)


def pair_counts_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every pair's mutual-friend count as sorted text and read it back with line positions."""
    output = resolve_output_folder(spark, output)
    reports.run_pair_counts(
        spark, Inputs(spark, data_dir).adjacency_text(), output, on_error="drop"
    )
    return read_pair_counts(spark, output, numbered=True)


ALL_REPORTS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY report ORDER BY line_key) AS line_pos FROM (
        SELECT 'mutual_friends_for_pairs' AS report, user_a || ',' || user_b AS line_key, mutual_friends AS line_value
        FROM ({MUTUAL_FRIENDS_FOR_PAIRS_SQL})
        UNION ALL SELECT 'max_mutual_pairs', user_a || ',' || user_b, mutual_count::TEXT FROM ({MAX_MUTUAL_PAIRS_SQL})
        UNION ALL SELECT 'mutual_friend_details', user_a || ',' || user_b, details FROM ({MUTUAL_FRIEND_DETAILS_SQL})
        UNION ALL SELECT 'max_friend_age', user_id::TEXT, concat(max_friend_age) FROM ({MAX_FRIEND_AGE_SQL}))"""


def all_reports_run(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Generate all four text reports in one restartable run and return the union of their lines."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, None)
    paths = inputs.adjacency_text(), inputs.profile_text()
    reports.run_all_reports(
        spark, *paths, *DETAIL_PAIR, output, as_of=as_of, on_error="drop"
    )
    report_dfs = (
        read_result(spark, f"{output}/{name}", numbered=True).selectExpr(
            f"'{name}' AS report", "key AS line_key", "value AS line_value", "line_pos"
        )
        for name in reports.REPORT_NAMES
    )
    return reduce(DataFrame.union, report_dfs)


LOADED_LINKS_SQL = build_statement("SELECT * FROM text_links")


def load_adjacency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the adjacency text into a typed link table, dropping duplicates and self-links."""
    return loads.load_adjacency(
        spark,
        Inputs(spark, data_dir).adjacency_text(),
        resolve_output_folder(spark, output),
        "drop",
    )


LOADED_PROFILES_SQL = build_statement(
    "SELECT user_id, user_name, dob_text, dob FROM text_profiles"
)


def load_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the profile text into a typed table, keeping the last line for each user."""
    return loads.load_profiles(
        spark,
        Inputs(spark, data_dir).profile_text(),
        resolve_output_folder(spark, output),
        "drop",
    )


REJECTED_LINES_SQL = build_statement(
    """SELECT 'adjacency' AS input_name, source_file, line_no,
              if(len(fields) <> 2, 'field_count', 'bad_id') AS reason, line_text
       FROM adjacency_ids WHERE len(fields) <> 2 OR bad_id
       UNION ALL
       SELECT 'profiles', source_file, line_no, if(len(fields) <> 10, 'field_count', 'bad_id'), line_text
       FROM profile_fields WHERE len(fields) <> 10 OR user_id IS NULL"""
)


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid lines from both exports and return them with their source and rejection reason."""
    inputs = Inputs(spark, data_dir)
    line_dfs = inputs.table("adjacency_lines"), inputs.table("profile_lines")
    return loads.quarantine_lines(*line_dfs, resolve_output_folder(spark, output))[0]


ADJACENCY_EXPORT_SQL = build_statement(
    """SELECT user_id, count(*) AS friend_count, string_agg(friend_id, ',' ORDER BY friend_id) AS friends
       FROM ties GROUP BY ALL"""
)


def adjacency_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the link table as well-formed adjacency text and read it back."""
    output = resolve_output_folder(spark, output)
    loads.export_adjacency(Inputs(spark, data_dir).raw_links(), output)
    friend_count_expr = f"{_ID_COUNT_SQL} AS friend_count"
    return read_result(spark, output).selectExpr(
        "bigint(key) AS user_id", friend_count_expr, "value AS friends"
    )


ADJACENCY_PIECES_SQL = build_statement(
    """SELECT user_id, piece_no, count(*) AS id_count, string_agg(friend_id, ',' ORDER BY friend_id) AS friends
       FROM cut GROUP BY ALL""",
    cut="SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY friend_id) - 1) // 50 + 1 AS piece_no FROM ties",
)


def adjacency_export_in_pieces(
    spark: SparkSession, data_dir: str, output: str | None = None, piece_size: int = 50
) -> DataFrame:
    """Export the link table as adjacency text, chunking long lists across lines, and read it back."""
    output = resolve_output_folder(spark, output)
    loads.export_adjacency_chunked(
        Inputs(spark, data_dir).raw_links(), output, piece_size
    )
    lines_df = add_row_numbers(
        read_result(spark, output, numbered=True), ["key"], ["line_pos"], "piece_no"
    )
    return lines_df.selectExpr(
        "bigint(key) AS user_id",
        "piece_no",
        f"{_ID_COUNT_SQL} AS id_count",
        "value AS friends",
    )
