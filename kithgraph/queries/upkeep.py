"""Table maintenance queries: audits, history tables, merges and incremental refreshes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.jobs.loads import audit_links
from kithgraph.operators import history
from kithgraph.operators.changes import diff_links
from kithgraph.operators.links import PAIR_KEYS, explode_adjacency
from kithgraph.operators.parsing import parse_adjacency, parse_profiles
from kithgraph.operators.profiles import get_latest_profiles
from kithgraph.queries.definitions import build_statement
from kithgraph.queries.inputs import SNAPSHOT_DATE, Inputs, resolve_output_folder
from kithgraph.sources.tables import write_table
from kithgraph.views.accounts import AccountErasures
from kithgraph.views.ages import MaxFriendAgesByLinks
from kithgraph.views.links import LinkTable, MutualCounts
from kithgraph.views.lists import UploadedLists
from kithgraph.views.profiles import ProfileTable
from kithgraph.views.suggestions import Suggestions

GRAPH_AUDIT_SQL = build_statement(
    """SELECT finding, count(j.finding) AS row_count, count(DISTINCT user_id) AS user_count
       FROM (SELECT unnest(['null_id', 'self_link', 'repeat', 'one_sided', 'sound']) AS finding)
       LEFT JOIN judged j USING (finding) GROUP BY ALL""",
    judged="""SELECT l.user_id, CASE
                  WHEN l.user_id IS NULL OR l.friend_id IS NULL THEN 'null_id'
                  WHEN l.user_id = l.friend_id THEN 'self_link'
                  WHEN row_number() OVER (PARTITION BY l.user_id, l.friend_id) > 1 THEN 'repeat'
                  WHEN back.user_id IS NULL THEN 'one_sided' ELSE 'sound' END AS finding
              FROM friend_links l LEFT JOIN links back ON back.user_id = l.friend_id AND back.friend_id = l.user_id""",
)


def graph_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize data quality findings for the link table and write invalid rows to a quarantine table."""
    return audit_links(
        Inputs(spark, data_dir).raw_links(), resolve_output_folder(spark, output)
    )


PROFILE_HISTORY_SQL = build_statement(
    """SELECT user_id, row_number() OVER saves AS version_no, user_name, dob_text,
              record_id AS from_record_id, lead(record_id) OVER saves AS to_record_id
       FROM starts WINDOW saves AS (PARTITION BY user_id ORDER BY record_id)""",
    starts="""SELECT * FROM profile_records WHERE user_id IS NOT NULL
              QUALIFY [user_name, dob_text]
                  IS DISTINCT FROM lag([user_name, dob_text]) OVER (PARTITION BY user_id ORDER BY record_id)""",
)


def profile_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the version history (SCD Type 2) of each profile."""
    versions_df = history.build_profile_history(
        Inputs(spark, data_dir).table("profile_records")
    )
    return write_table(versions_df, resolve_output_folder(spark, output))


LINK_HISTORY_SQL = build_statement(
    """SELECT user_id, friend_id, count(*) FILTER (present) OVER edits AS period_no,
              changed_at AS valid_from, lead(changed_at) OVER edits AS valid_to
       FROM turns WINDOW edits AS (PARTITION BY user_id, friend_id ORDER BY changed_at NULLS FIRST, change_id)
       QUALIFY present""",
    turns="""SELECT * FROM link_events QUALIFY present <> lag(present, 1, false) OVER (
                 PARTITION BY user_id, friend_id ORDER BY changed_at NULLS FIRST, change_id)""",
)


def link_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the validity periods of each link."""
    inputs = Inputs(spark, data_dir)
    periods_df = history.build_link_history(
        inputs.raw_links(), inputs.table("link_changes")
    )
    return write_table(periods_df, resolve_output_folder(spark, output))


SNAPSHOT_DIFF_SQL = build_statement(
    """SELECT user_id, friend_id, 'add' AS change_kind FROM links ANTI JOIN text_links USING (user_id, friend_id)
       UNION ALL SELECT user_id, friend_id, 'remove' FROM text_links ANTI JOIN links USING (user_id, friend_id)"""
)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed in the link table relative to the text export."""
    inputs = Inputs(spark, data_dir)
    return diff_links(
        explode_adjacency(parse_adjacency(inputs.table("adjacency_lines"), "drop")),
        inputs.raw_links(),
    )


MERGED_LINKS_SQL = build_statement("SELECT * FROM new_links")


def links_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change log into the stored link table and return the updated table."""
    inputs = Inputs(spark, data_dir)
    table = LinkTable(spark, resolve_output_folder(spark, output)).start(
        inputs.raw_links()
    )
    table.apply(inputs.table("link_changes"))
    return table.result()


UPSERTED_LISTS_SQL = build_statement(
    """SELECT user_id, friend_id, upload_id FROM upload_entries SEMI JOIN winners USING (upload_id)
       UNION ALL SELECT user_id, friend_id, NULL FROM links ANTI JOIN winners USING (user_id)""",
    winners="""SELECT * FROM uploads
               QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY uploaded_at DESC, upload_id DESC) = 1""",
)


def friend_lists_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace each user's stored friend list with their latest upload and return the updated link table."""
    inputs = Inputs(spark, data_dir)
    table = UploadedLists(spark, resolve_output_folder(spark, output)).start(
        inputs.raw_links()
    )
    table.apply(inputs.table("list_uploads"))
    return table.result()


UPSERTED_PROFILES_SQL = build_statement(
    """SELECT user_id, r.user_name, r.dob_text,
              CASE WHEN t.user_id IS NULL THEN 'inserted'
                   WHEN t.user_name = r.user_name AND t.dob_text = r.dob_text THEN 'unchanged'
                   ELSE 'updated' END AS outcome
       FROM profiles r LEFT JOIN text_profiles t USING (user_id)
       UNION ALL SELECT user_id, user_name, dob_text, 'kept' FROM text_profiles ANTI JOIN profiles USING (user_id)"""
)


def profiles_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest profile records into the profiles from the text export and return the result."""
    inputs = Inputs(spark, data_dir)
    parsed_df = parse_profiles(inputs.table("profile_lines"), "drop")
    exported_profiles_df = get_latest_profiles(
        parsed_df, F.struct("source_file", "line_no")
    )
    table = ProfileTable(spark, resolve_output_folder(spark, output)).start(
        exported_profiles_df
    )
    table.apply(inputs.table("profile_records"))
    return table.result()


MOVED_MUTUAL_COUNTS_SQL = build_statement(
    """SELECT user_a, user_b, was.mutual_count AS old_count, now.mutual_count AS new_count
       FROM pair_lists was FULL JOIN new_pair_lists now USING (user_a, user_b)
       WHERE old_count IS DISTINCT FROM new_count"""
)


def mutual_counts_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored mutual-friend counts from the link changes and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    view = MutualCounts(spark, resolve_output_folder(spark, output)).start(
        inputs.raw_links()
    )
    return view.apply(inputs.table("link_changes")).selectExpr(
        *PAIR_KEYS, "old_count", "mutual_count AS new_count"
    )


MOVED_MAX_FRIEND_AGES_SQL = build_statement(
    """SELECT user_id, was.max_friend_age AS old_max_age, now.max_friend_age AS new_max_age
       FROM max_ages was FULL JOIN new_max_ages now USING (user_id)
       WHERE old_max_age IS DISTINCT FROM new_max_age"""
)


def max_friend_age_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Refresh the stored maximum friend ages from the link changes and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    view = MaxFriendAgesByLinks(spark, resolve_output_folder(spark, output), as_of)
    refreshed_df = view.start(
        inputs.raw_links(), inputs.table("profile_records")
    ).apply(inputs.table("link_changes"))
    changed_df = refreshed_df.filter("NOT old_max_age <=> max_friend_age")
    return changed_df.selectExpr(
        "user_id", "old_max_age", "max_friend_age AS new_max_age"
    )


MOVED_SUGGESTIONS_SQL = build_statement(
    """SELECT user_id, suggestion_rank, was.suggested_id AS old_suggested_id, was.common_count AS old_count,
              now.suggested_id AS new_suggested_id, now.common_count AS new_count
       FROM suggestions was FULL JOIN new_suggestions now USING (user_id, suggestion_rank)
       WHERE old_suggested_id IS DISTINCT FROM new_suggested_id OR old_count IS DISTINCT FROM new_count"""
)


def friend_suggestions_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored friend suggestions from the link changes and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    view = Suggestions(spark, resolve_output_folder(spark, output)).start(
        inputs.raw_links()
    )
    changed_df = view.apply(inputs.table("link_changes"))
    return changed_df.withColumnsRenamed(
        {"suggested_id": "new_suggested_id", "common_count": "new_count"}
    )


ERASURE_LOSSES_SQL = build_statement(
    """SELECT user_id, user_id IN (FROM fakes) AS erased, coalesce(lost, 0) AS links_removed,
              coalesce(listed - lost, 0) AS links_left, coalesce(saves, 0) AS records_removed
       FROM fakes FULL JOIN lists_hit USING (user_id) LEFT JOIN records_hit USING (user_id)""",
    fakes="""SELECT user_id FROM account_reviews WHERE user_id IS NOT NULL AND is_fake IS NOT NULL
             GROUP BY user_id HAVING arg_max(is_fake, review_id)""",
    lists_hit="""SELECT user_id, count(*) AS listed,
                        count(*) FILTER (user_id IN (FROM fakes) OR friend_id IN (FROM fakes)) AS lost
                 FROM links GROUP BY user_id HAVING lost > 0""",
    records_hit="SELECT user_id, count(*) AS saves FROM profile_records SEMI JOIN fakes USING (user_id) GROUP BY ALL",
)


def account_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the stored links and profile records of accounts flagged as fake and return deletion counts per user."""
    inputs = Inputs(spark, data_dir)
    view = AccountErasures(spark, resolve_output_folder(spark, output)).start(
        inputs.raw_links(), inputs.table("profile_records")
    )
    view.apply(inputs.verdicts())
    return view.result()
