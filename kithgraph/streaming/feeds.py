"""Streaming job definitions. Each pairs a stream with the materialized view it maintains at `path`.

No job sets a watermark, so late data is never dropped and results do not depend on arrival order
or micro-batch boundaries.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithgraph.operators.changes import filter_valid_adds, filter_valid_changes
from kithgraph.operators.parsing import parse_adjacency
from kithgraph.operators.profiles import get_latest_records
from kithgraph.streaming.runner import deduplicate_stream, start_view_stream
from kithgraph.views.activity import (
    AddBursts,
    DailyChanges,
    PairAnswers,
    ReciprocalAdds,
)
from kithgraph.views.ages import MaxFriendAgesByProfiles
from kithgraph.views.base import MaterializedView
from kithgraph.views.links import FriendCounts, MutualCounts
from kithgraph.views.lists import ListDeltas, MergedLists
from kithgraph.views.profiles import LatestProfiles


@dataclass(frozen=True)
class Feed:
    stream: DataFrame
    view: MaterializedView

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or run until caught up if omitted."""
        return start_view_stream(self.stream, self.view, every)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the view's result."""
        self.start().awaitTermination()
        return self.view.result()


def build_adjacency_feed(
    lines_df: DataFrame, path: str, on_error: str = "fail"
) -> Feed:
    """Build a feed that merges adjacency lines into each user's friend list."""
    return Feed(
        parse_adjacency(lines_df, on_error),
        MergedLists(lines_df.sparkSession, path).start(),
    )


def build_latest_profiles_feed(records_df: DataFrame, path: str) -> Feed:
    """Build a feed that maintains each user's latest profile and save count."""
    return Feed(
        get_latest_records(records_df),
        LatestProfiles(records_df.sparkSession, path).start(),
    )


def friend_counts(changes_df: DataFrame, links_df: DataFrame, path: str) -> Feed:
    """Build a feed that maintains each user's friend count, starting from a snapshot of links."""
    return Feed(
        filter_valid_changes(changes_df),
        FriendCounts(links_df.sparkSession, path).start(links_df),
    )


def build_mutual_counts_feed(
    changes_df: DataFrame, links_df: DataFrame, path: str
) -> Feed:
    """Build a feed that maintains each pair's mutual friend count, starting from a snapshot of links."""
    return Feed(
        filter_valid_changes(changes_df),
        MutualCounts(links_df.sparkSession, path).start(links_df),
    )


def build_max_friend_ages_feed(
    records_df: DataFrame, links_df: DataFrame, path: str, as_of: date
) -> Feed:
    """Build a feed that maintains each user's maximum friend age as profiles are created and updated."""
    return Feed(
        records_df,
        MaxFriendAgesByProfiles(links_df.sparkSession, path, as_of).start(links_df),
    )


def build_list_deltas_feed(
    uploads_df: DataFrame, links_df: DataFrame, path: str
) -> Feed:
    """Build a feed that diffs consecutive friend list uploads into adds and removes."""
    return Feed(uploads_df, ListDeltas(links_df.sparkSession, path).start(links_df))


def build_pair_answers_feed(
    requests_df: DataFrame, links_df: DataFrame, path: str
) -> Feed:
    """Build a feed that answers each mutual friend request once, ignoring duplicate deliveries."""
    deduplicated_df = deduplicate_stream(
        requests_df.select("request_id", "user_id", "other_id")
    )
    return Feed(
        deduplicated_df, PairAnswers(links_df.sparkSession, path).start(links_df)
    )


def build_reciprocal_adds_feed(
    changes_df: DataFrame, path: str, hours: int = 168
) -> Feed:
    """Build a feed that matches each add with the other user's reciprocal add."""
    return Feed(
        filter_valid_changes(changes_df),
        ReciprocalAdds(changes_df.sparkSession, path, hours).start(),
    )


def build_daily_changes_feed(
    changes_df: DataFrame, path: str, late_after_minutes: int = 60
) -> Feed:
    """Build a feed that counts changes, distinct users and late arrivals by UTC event date."""
    is_late_sql = f"unix_micros(received_at) - unix_micros(changed_at) > {late_after_minutes * 60_000_000}L"
    unpivoted_df = filter_valid_changes(changes_df).selectExpr(
        "date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400))) AS change_day",
        "change_kind",
        f"stack(2, change_id, {is_late_sql}, null, null, null, user_id) AS (change_id, late, user_id)",
    )
    view = DailyChanges(
        changes_df.sparkSession, path, late_after_minutes=late_after_minutes
    )
    return Feed(deduplicate_stream(unpivoted_df), view.start())


def build_add_bursts_feed(
    changes_df: DataFrame,
    path: str,
    min_adds: int = 10,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> Feed:
    """Build a feed that alerts on each sliding window in which a user adds at least `min_adds` distinct friends."""
    windowed_df = filter_valid_adds(changes_df).select(
        "user_id", "friend_id", F.window("changed_at", window_duration, slide_duration)
    )
    adds_df = windowed_df.selectExpr(
        "user_id", "window.start AS window_start", "friend_id"
    )
    view = AddBursts(
        changes_df.sparkSession,
        path,
        min_adds,
        length=window_duration,
        slide=slide_duration,
    )
    return Feed(deduplicate_stream(adds_df), view.start())
