"""Test that materialized views converge regardless of input batching, ordering, replays or interruptions."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kithgraph.operators import mutual
from kithgraph.operators.links import friend_counts
from kithgraph.queries import streams, upkeep
from kithgraph.queries.definitions import build_statement
from kithgraph.queries.inputs import SNAPSHOT_DATE, Inputs
from kithgraph.sources import files
from kithgraph.sources.store import Store
from kithgraph.sources.tables import SCHEMAS
from kithgraph.sources.text import stream_lines
from kithgraph.streaming import feeds
from kithgraph.views.accounts import AccountErasures
from kithgraph.views.activity import ReciprocalAdds
from kithgraph.views.ages import MaxFriendAgesByLinks
from kithgraph.views.links import LinkTable, MutualCounts
from kithgraph.views.lists import MergedLists, UploadedLists
from kithgraph.views.suggestions import Suggestions
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    collect_by_key,
    make_df,
    collect_row_counts,
    read_table_rows,
    write_tables,
)
from tests.networks import timestamp_at, make_bidirectional_links


def _split_shuffled_halves(data_dir: str, name: str) -> list[list[tuple]]:
    rows = read_table_rows(data_dir, name)
    random.Random(3).shuffle(rows)
    return [rows[::2], rows[1::2]]


def _apply_in_two_batches(view, data_dir: str, name: str):
    """Apply a table in two batches, assert that replaying the first is a no-op, and return the view's result."""
    first_batch, second_batch = (
        make_df(view.store.spark, name, rows)
        for rows in _split_shuffled_halves(data_dir, name)
    )
    view.apply(first_batch)
    view.apply(second_batch)
    version = view.store.version
    assert view.apply(first_batch).isEmpty()
    assert view.store.version == version
    return view.result()


def test_link_table(spark, odd_dir, tmp_path):
    view = LinkTable(spark, str(tmp_path)).start(Inputs(spark, odd_dir).raw_links())
    assert_matches_sql(
        _apply_in_two_batches(view, odd_dir, "link_changes"),
        upkeep.MERGED_LINKS_SQL,
        odd_dir,
    )


def test_invalid_changes_are_quarantined_with_reason(spark, tmp_path):
    invalid_rows = [
        (None, 1, "add", timestamp_at(0)),
        (1, 1, "add", timestamp_at(0)),
        (1, 2, "add", None),
        (1, 2, None, timestamp_at(0)),
    ]
    changes = [(n, *row, timestamp_at(0)) for n, row in enumerate(invalid_rows)]
    view = LinkTable(spark, str(tmp_path)).start(
        make_df(spark, "friend_links", [(5, 6)])
    )
    view.apply(make_df(spark, "link_changes", changes * 2))
    reasons = collect_by_key(view.quarantine().select("change_id", "reason"))
    assert reasons == {0: "null_id", 1: "self_link", 2: "no_time", 3: "unknown_kind"}


def test_uploaded_lists(spark, odd_dir, tmp_path, any_size):
    view = UploadedLists(spark, str(tmp_path)).start(Inputs(spark, odd_dir).raw_links())
    assert_matches_sql(
        _apply_in_two_batches(view, odd_dir, "list_uploads"),
        upkeep.UPSERTED_LISTS_SQL,
        odd_dir,
    )


def test_mutual_counts_are_recomputed_incrementally(spark, odd_dir, tmp_path, any_size):
    view = MutualCounts(spark, str(tmp_path)).start(Inputs(spark, odd_dir).raw_links())
    view.recount_share = 1
    assert_matches_sql(
        _apply_in_two_batches(view, odd_dir, "link_changes"),
        streams.CURRENT_MUTUAL_COUNTS_SQL,
        odd_dir,
    )


def test_incremental_max_friend_ages_match_full_rebuild(
    spark, odd_dir, tmp_path, any_size
):
    inputs = Inputs(spark, odd_dir)
    records = inputs.table("profile_records")
    view = MaxFriendAgesByLinks(spark, f"{tmp_path}/kept", SNAPSHOT_DATE).start(
        inputs.raw_links(), records
    )
    incremental_result = collect_by_key(
        _apply_in_two_batches(view, odd_dir, "link_changes")
    )
    final_links = view.store.read("links").filter("present")
    rebuilt_view = MaxFriendAgesByLinks(
        spark, f"{tmp_path}/fresh", SNAPSHOT_DATE
    ).start(final_links, records)
    assert incremental_result == collect_by_key(rebuilt_view.result())


def test_profile_upsert_is_idempotent(spark, odd_dir, tmp_path):
    upkeep.profiles_upsert(spark, odd_dir, str(tmp_path))
    version = Store(spark, str(tmp_path)).version
    assert_matches_sql(
        upkeep.profiles_upsert(spark, odd_dir, str(tmp_path)),
        upkeep.UPSERTED_PROFILES_SQL,
        odd_dir,
    )
    assert Store(spark, str(tmp_path)).version == version


def test_path_reuse_with_different_view_or_parameters_is_rejected(spark, tmp_path):
    ReciprocalAdds(spark, str(tmp_path), hours=1).start()
    with pytest.raises(ValueError, match="was created for"):
        ReciprocalAdds(spark, str(tmp_path), hours=2)
    with pytest.raises(ValueError, match="was created for"):
        LinkTable(spark, str(tmp_path))


class LandingZone:
    """A copy of a data directory in which one table starts empty and is loaded in two shuffled batches."""

    def __init__(self, source_dir: str, folder: Path, name: str):
        self.data_dir = str(
            shutil.copytree(
                source_dir, folder, ignore=shutil.ignore_patterns(f"{name}.*")
            )
        )
        self._name = name
        self._halves = _split_shuffled_halves(source_dir, name)
        (folder / f"{name}.parquet").mkdir()

    def land_half(self) -> None:
        batch = make_arrow_table(SCHEMAS[self._name], self._halves.pop())
        pq.write_table(
            batch, f"{self.data_dir}/{self._name}.parquet/{len(self._halves)}.parquet"
        )


STREAMS = {
    streams.stream_latest_profiles: ("profile_records", streams.LATEST_RECORDS_SQL),
    streams.stream_friend_counts: ("link_changes", streams.CURRENT_FRIEND_COUNTS_SQL),
    streams.stream_daily_changes: ("link_changes", streams.DAILY_CHANGES_SQL),
    streams.stream_pair_answers: ("pair_requests", streams.PAIR_ANSWERS_SQL),
    streams.stream_max_friend_age: (
        "profile_records",
        streams.CURRENT_MAX_FRIEND_AGES_SQL,
    ),
    streams.stream_mutual_counts: ("link_changes", streams.CURRENT_MUTUAL_COUNTS_SQL),
    streams.stream_returned_adds: ("link_changes", streams.RETURNED_ADDS_SQL),
    streams.stream_add_bursts: ("link_changes", streams.ADD_BURSTS_SQL),
    streams.stream_list_deltas: ("list_uploads", streams.LIST_DELTAS_SQL),
}


@pytest.mark.parametrize("query", STREAMS)
def test_resumed_stream_with_late_data_matches_batch_result(
    spark, odd_dir, tmp_path, query
):
    table_name, sql = STREAMS[query]
    landing = LandingZone(odd_dir, tmp_path / "data", table_name)
    for _ in range(2):
        landing.land_half()
        result = query(spark, landing.data_dir, f"{tmp_path}/view")
    assert_matches_sql(result, sql, odd_dir)


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_the_commit", "after_the_commit"]
)
def test_stream_counts_exactly_once_after_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, committed
):
    landing = LandingZone(odd_dir, tmp_path / "data", "link_changes")
    write_json = files.write_json

    def interrupt_commit(*args):
        if committed:
            write_json(*args)
        raise InterruptedError

    landing.land_half()
    streams.stream_daily_changes(spark, landing.data_dir, f"{tmp_path}/view")
    landing.land_half()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_json", interrupt_commit)
        streams.stream_daily_changes(spark, landing.data_dir, f"{tmp_path}/view")
    result = streams.stream_daily_changes(spark, landing.data_dir, f"{tmp_path}/view")
    assert_matches_sql(result, streams.DAILY_CHANGES_SQL, odd_dir)


def test_missing_or_mismatched_checkpoint_is_rejected(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first.txt").write_text("1\t2\n")
    feed = feeds.build_adjacency_feed(
        stream_lines(spark, f"{tmp_path}/inbox"), f"{tmp_path}/view"
    )
    feed.catch_up()
    with pytest.raises(ValueError, match="follows stream"):
        Store(spark, f"{tmp_path}/view").bind_stream("another")

    shutil.copytree(
        tmp_path / "view",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(FileNotFoundError, match="has lost"):
        feeds.build_adjacency_feed(
            stream_lines(spark, f"{tmp_path}/inbox"), f"{tmp_path}/restored"
        ).start()


def test_ingest_writes_only_new_links(spark, tmp_path):
    view = MergedLists(spark, str(tmp_path)).start()
    for friends, expected_new_ids in (([2, 3], {2, 3}), ([3, 4], {4}), ([2, 4], set())):
        written = view.apply(
            make_df(spark, "user_id bigint, friends array<bigint>", [(1, friends)])
        )
        assert {row.friend_id for row in written.collect()} == expected_new_ids
    assert len(view.store.superseded_folders()) == 1


def test_small_batch_counts_only_affected_friend_lists(spark, tmp_path, monkeypatch):
    triangles = [
        (offset + a, offset + b)
        for offset in range(0, 600, 3)
        for a in range(3)
        for b in range(3)
    ]
    view = MutualCounts(spark, str(tmp_path)).start(
        make_df(spark, "friend_links", triangles)
    )
    row_counts = []
    monkeypatch.setattr(
        mutual,
        "friend_counts",
        lambda links: row_counts.append(links.count()) or friend_counts(links),
    )
    removals = [
        (n, 3 * n, 3 * n + 1, "remove", timestamp_at(0), timestamp_at(0))
        for n in range(10)
    ]
    assert view.apply(make_df(spark, "link_changes", removals)).count() == 20
    assert max(row_counts) <= 60


def test_running_ingest_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    feed = feeds.build_adjacency_feed(
        stream_lines(spark, str(input_dir)), f"{tmp_path}/view"
    )
    expected_by_input = {
        "1\t10,2,1\n": {1: (2, "2,10")},
        "1\t3,2\n2\t1\n3\t\n": {1: (3, "2,3,10"), 2: (1, "1")},
    }
    query = feed.start(every="200 milliseconds")
    try:
        for batch_id, (text, expected) in enumerate(expected_by_input.items()):
            (tmp_path / "draft").write_text(text)
            (tmp_path / "draft").rename(input_dir / f"{batch_id}.txt")
            while feed.view.store.batch_id < batch_id:
                query.processAllAvailable()
            assert collect_by_key(feed.view.result()) == expected
    finally:
        query.stop()


def test_suggestions_are_recomputed_incrementally(spark, tmp_path):
    ring = make_bidirectional_links(
        (user, (user + step) % 60) for user in range(60) for step in (1, 2, 3)
    ) + [(40, 50)]
    edits = [
        (0, 1, "remove"),
        (20, 25, "add"),
        (25, 20, "add"),
        (40, 50, "remove"),
        (50, 40, "add"),
    ]
    changes = [
        (n, *edit, timestamp_at(0), timestamp_at(0)) for n, edit in enumerate(edits)
    ]
    data_dir = write_tables(tmp_path / "data", friend_links=ring, link_changes=changes)
    view = Suggestions(spark, f"{tmp_path}/view").start(
        make_df(spark, "friend_links", ring)
    )

    updates = view.apply(make_df(spark, "link_changes", changes))
    updates = updates.withColumnsRenamed(
        {"suggested_id": "new_suggested_id", "common_count": "new_count"}
    )
    assert_matches_sql(updates, upkeep.MOVED_SUGGESTIONS_SQL, data_dir)
    assert_matches_sql(
        view.result(), build_statement("SELECT * FROM new_suggestions"), data_dir
    )
    version = view.store.version
    assert view.apply(make_df(spark, "link_changes", changes)).isEmpty()
    assert view.store.version == version


def test_erasures_are_cumulative_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def make_verdicts(*fake_ids):
        return make_df(
            spark,
            "user_id bigint, is_fake boolean",
            [(1, False), *((user, True) for user in fake_ids)],
        )

    def interrupt_commit(*_):
        raise InterruptedError

    links = make_df(
        spark,
        "friend_links",
        [(1, 2), (1, 2), (1, 3), (1, 4), (2, 1), (3, 2), (3, 4), (4, 1), (None, 2)],
    )
    records = make_df(
        spark,
        "profile_records",
        [(n, user, None, None) for n, user in enumerate([1, 2, 2, 3, None])],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        interrupted_view = AccountErasures(spark, str(tmp_path)).start(links, records)
        patch.setattr(files, "write_json", interrupt_commit)
        interrupted_view.apply(make_verdicts(2))

    view = AccountErasures(spark, str(tmp_path)).start(links, records)
    assert (view.links().count(), view.records().count()) == (7, 5)
    view.apply(make_verdicts(2, 9, None))
    view.apply(make_verdicts(2, 3))
    expected = {
        1: (False, 2, 1, 0),
        2: (True, 1, 0, 2),
        3: (True, 2, 0, 1),
        9: (True, 0, 0, 0),
    }
    assert collect_by_key(view.result()) == expected
    assert set(collect_row_counts(view.links())) == {(1, 4), (4, 1)}
    assert collect_by_key(view.records().select("record_id", "user_id")) == {
        0: 1,
        4: None,
    }
    version = view.store.version
    assert view.apply(make_verdicts(2, 3, 9)).isEmpty()
    assert view.store.version == version
