"""Streaming jobs that run until all available input has been processed.

When rerun with the same `output`, a job resumes from its checkpoint and processes only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.queries.definitions import build_statement
from kithgraph.queries.inputs import SNAPSHOT_DATE, Inputs, resolve_output_folder
from kithgraph.sources.text import stream_lines
from kithgraph.streaming import feeds

INGESTED_LISTS_SQL = build_statement(
    """SELECT user_id, count(*) AS friend_count, string_agg(friend_id, ',' ORDER BY friend_id) AS friends
       FROM text_links GROUP BY ALL"""
)


def stream_adjacency_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived adjacency export as a file stream and return each user's merged friend list."""
    lines_df = stream_lines(spark, Inputs(spark, data_dir).adjacency_text())
    return feeds.build_adjacency_feed(
        lines_df, resolve_output_folder(spark, None), on_error="drop"
    ).catch_up()


LATEST_RECORDS_SQL = build_statement(
    """SELECT user_id, p.record_id, p.user_name, p.dob_text, count(*) AS save_count
       FROM profiles p JOIN profile_records USING (user_id) GROUP BY ALL"""
)


def stream_latest_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest profile per user from records that may arrive out of order."""
    records_df = Inputs(spark, data_dir).stream("profile_records")
    return feeds.build_latest_profiles_feed(
        records_df, resolve_output_folder(spark, output)
    ).catch_up()


CURRENT_FRIEND_COUNTS_SQL = build_statement(
    """SELECT user_id, sum(now)::BIGINT AS friend_count, sum(now - was)::BIGINT AS net_change
       FROM (SELECT user_id, 1 AS was, 0 AS now FROM links
             UNION ALL SELECT user_id, 0, 1 FROM new_links
             UNION ALL SELECT user_id, 0, 0 FROM changes)
       GROUP BY ALL"""
)


def stream_friend_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each user's friend count from a stream of add and remove events."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return feeds.friend_counts(
        inputs.stream("link_changes"), inputs.raw_links(), output
    ).catch_up()


DAILY_CHANGES_SQL = build_statement(
    """SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, change_kind, count(*) AS change_count,
              count(DISTINCT user_id) AS user_count,
              count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_count
       FROM changes GROUP BY ALL"""
)


def stream_daily_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count add and remove events by event date, handling late and redelivered rows."""
    return feeds.build_daily_changes_feed(
        Inputs(spark, data_dir).stream("link_changes"),
        resolve_output_folder(spark, output),
    ).catch_up()


PAIR_ANSWERS_SQL = build_statement(
    """SELECT DISTINCT request_id,
              CASE WHEN NOT coalesce(user_id <> other_id, false) THEN 'invalid' WHEN reciprocal THEN 'friends'
                   WHEN NOT reciprocal THEN 'one_sided' ELSE 'not_linked' END AS outcome,
              mutual_friends
       FROM pair_requests
       LEFT JOIN pair_lists ON user_a = least(user_id, other_id) AND user_b = greatest(user_id, other_id)"""
)


def stream_pair_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer each mutual-friend request in the stream exactly once."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return feeds.build_pair_answers_feed(
        inputs.stream("pair_requests"), inputs.raw_links(), output
    ).catch_up()


CURRENT_MAX_FRIEND_AGES_SQL = build_statement("SELECT * FROM max_ages")


def stream_max_friend_age(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Maintain the maximum friend age per user from a stream of profile updates."""
    inputs = Inputs(spark, data_dir)
    records_df = inputs.stream("profile_records")
    return feeds.build_max_friend_ages_feed(
        records_df, inputs.raw_links(), resolve_output_folder(spark, output), as_of
    ).catch_up()


CURRENT_MUTUAL_COUNTS_SQL = build_statement(
    "SELECT user_a, user_b, mutual_count FROM new_pair_lists"
)


def stream_mutual_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each pair's mutual-friend count as links are added and removed."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return feeds.build_mutual_counts_feed(
        inputs.stream("link_changes"), inputs.raw_links(), output
    ).catch_up()


RETURNED_ADDS_SQL = build_statement(
    """SELECT a.change_id, a.user_id, a.friend_id, b.change_id AS return_change_id, b.changed_at AS returned_at
       FROM adds a LEFT JOIN adds b ON b.user_id = a.friend_id AND b.friend_id = a.user_id
           AND epoch_us(b.changed_at) - epoch_us(a.changed_at) BETWEEN 0 AND 168 * 3600000000
       QUALIFY row_number() OVER (PARTITION BY a.change_id ORDER BY b.changed_at, b.change_id) = 1""",
    adds="SELECT * FROM changes WHERE change_kind = 'add'",
)


def stream_returned_adds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each add event to the earliest reciprocal add within seven days, if any."""
    return feeds.build_reciprocal_adds_feed(
        Inputs(spark, data_dir).stream("link_changes"),
        resolve_output_folder(spark, output),
    ).catch_up()


ADD_BURSTS_SQL = build_statement(
    """SELECT user_id, to_timestamp((floor(epoch(changed_at) / 300) - back) * 300) AS window_start,
              count(DISTINCT friend_id) AS added_count
       FROM (SELECT *, unnest([0, 1]) AS back FROM changes WHERE change_kind = 'add')
       GROUP BY ALL HAVING added_count >= 10"""
)


def stream_add_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return alerts for users who add at least ten distinct friends in a ten-minute sliding window."""
    return feeds.build_add_bursts_feed(
        Inputs(spark, data_dir).stream("link_changes"),
        resolve_output_folder(spark, output),
    ).catch_up()


LIST_DELTAS_SQL = build_statement(
    """SELECT upload_id, friend_id, user_id, 'add' AS change_kind FROM (FROM upload_entries EXCEPT FROM earlier)
       UNION ALL SELECT upload_id, friend_id, user_id, 'remove' FROM (FROM earlier EXCEPT FROM upload_entries)""",
    chained="""SELECT upload_id, user_id,
                      lag(upload_id) OVER (PARTITION BY user_id ORDER BY uploaded_at, upload_id) AS previous_id
               FROM uploads""",
    earlier="""SELECT c.upload_id, c.user_id, friend_id
               FROM chained c JOIN upload_entries e ON e.upload_id = previous_id
               UNION ALL SELECT upload_id, user_id, friend_id
               FROM chained JOIN links USING (user_id) WHERE previous_id IS NULL""",
)


def stream_list_deltas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Diff each uploaded friend list against its previous version to find added and removed links."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return feeds.build_list_deltas_feed(
        inputs.stream("list_uploads"), inputs.raw_links(), output
    ).catch_up()
