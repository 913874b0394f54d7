"""Change history of profiles and links."""

from pyspark.sql import DataFrame

from kithgraph.operators.changes import (
    changes_to_link_states,
    build_initial_link_states,
)
from kithgraph.operators.links import LINK_KEYS
from kithgraph.plans.ordered import add_row_numbers, add_preceding_aggregates
from kithgraph.plans.scratch import share
from kithgraph.plans.skew import HotKeys


def build_profile_history(records: DataFrame) -> DataFrame:
    """Return one row per profile version (SCD Type 2). Unchanged records extend the previous version."""
    partition_keys = ["user_id"]
    order_by = ["record_id"]
    records = records.filter("user_id IS NOT NULL")
    hot_keys = HotKeys.find(records, partition_keys)
    with_previous = add_preceding_aggregates(
        records,
        partition_keys,
        order_by,
        {"before": ("max", "struct(record_id, user_name, dob_text)")},
        hot=hot_keys,
    )
    version_starts = with_previous.filter(
        "before IS NULL OR NOT (before.user_name <=> user_name AND before.dob_text <=> dob_text)"
    )
    versions = add_row_numbers(
        version_starts.drop("before"), partition_keys, order_by, "version_no", hot_keys
    )
    version_ranges = add_preceding_aggregates(
        versions,
        partition_keys,
        order_by,
        {"to_record_id": ("min", "record_id")},
        descending=True,
        hot=hot_keys,
    )
    return version_ranges.selectExpr(
        "user_id",
        "version_no",
        "user_name",
        "dob_text",
        "record_id AS from_record_id",
        "to_record_id",
    )


def build_link_history(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return (user_id, friend_id, period_no, valid_from, valid_to) for each validity period of a link.

    valid_from is null for a period that starts in the snapshot, and valid_to is null while the period
    is open. Only links in the change log are sorted; all others pass straight through.
    """
    order_by = ["changed_at", "change_id"]
    snapshot = build_initial_link_states(links)
    change_states = share(changes_to_link_states(changes).distinct())
    changed_keys = change_states.select(*LINK_KEYS).distinct()
    hot_keys = HotKeys.find(change_states, LINK_KEYS)

    events = change_states.union(snapshot.join(changed_keys, LINK_KEYS, "left_semi"))
    with_previous = add_preceding_aggregates(
        events,
        LINK_KEYS,
        order_by,
        {"before": ("max", "struct(changed_at, change_id, present)")},
        hot=hot_keys,
    )
    # After dropping no-op events, the rest alternate between opening and closing a period.
    transitions = with_previous.filter(
        "present <> coalesce(before.present, false)"
    ).drop("before")
    transitions = add_row_numbers(transitions, LINK_KEYS, order_by, "turn", hot_keys)
    transitions = add_preceding_aggregates(
        transitions,
        LINK_KEYS,
        order_by,
        {"valid_to": ("min", "changed_at")},
        descending=True,
        hot=hot_keys,
    )
    periods = transitions.filter("present").selectExpr(
        *LINK_KEYS,
        "(turn + 1) div 2 AS period_no",
        "changed_at AS valid_from",
        "valid_to",
    )
    return periods.union(
        snapshot.join(changed_keys, LINK_KEYS, "left_anti").selectExpr(
            *LINK_KEYS, "1L", "null", "null"
        )
    )


def match_reciprocal_adds(adds: DataFrame, hours: int) -> DataFrame:
    """Match each add to the first reciprocal add within `hours`, as return_change_id and returned_at.

    `adds` must be deduplicated. Each pair's adds are scanned once in reverse chronological order,
    tracking the nearest add in each direction, which avoids a quadratic self-join.
    """
    adds_by_role = adds.selectExpr(
        "*", "explode(array(false, true)) AS answers"
    ).selectExpr(
        "*",
        "if(answers, friend_id, user_id) AS asker",
        "if(answers, user_id, friend_id) AS asked",
    )
    next_reply_agg = {
        "reply": ("min", "if(answers, struct(changed_at, change_id), null)")
    }
    order_by = ["changed_at", "answers", "change_id"]
    matched = add_preceding_aggregates(
        adds_by_role, ["asker", "asked"], order_by, next_reply_agg, descending=True
    ).filter("NOT answers")
    within_window_sql = f"unix_micros(reply.changed_at) - unix_micros(changed_at) <= {hours * 3_600_000_000}L"
    return matched.selectExpr(
        *adds.columns,
        f"if({within_window_sql}, reply.change_id, null) AS return_change_id",
        f"if({within_window_sql}, reply.changed_at, null) AS returned_at",
    )
