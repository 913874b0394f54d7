"""Friend list changes: individual adds and removes, full-list uploads, and snapshot diffs.

A link state is (user_id, friend_id, changed_at, change_id, present): the latest known change for a
link. Removed links are kept as tombstones, so an older, late-arriving add cannot restore them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.links import LINK_KEYS, clean_links, filter_valid_links
from kithgraph.plans.skew import prefiltered_left_join

_REJECTION_REASON_SQL = """CASE
    WHEN user_id IS NULL OR friend_id IS NULL THEN 'null_id'
    WHEN user_id = friend_id THEN 'self_link'
    WHEN changed_at IS NULL THEN 'no_time'
    WHEN change_kind IS NULL OR change_kind NOT IN ('add', 'remove') THEN 'unknown_kind'
END"""


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep adds and removes with two distinct users and a timestamp. Redelivered rows are not deduplicated."""
    return changes.filter(
        "user_id <> friend_id AND changed_at IS NOT NULL AND change_kind IN ('add', 'remove')"
    )


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes with their rejection `reason`."""
    return (
        changes.withColumn("reason", F.expr(_REJECTION_REASON_SQL))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def filter_valid_adds(changes: DataFrame) -> DataFrame:
    return (
        filter_valid_changes(changes)
        .filter("change_kind = 'add'")
        .select("change_id", *LINK_KEYS, "changed_at")
    )


def changes_to_link_states(changes: DataFrame) -> DataFrame:
    """Convert each valid change to a link state."""
    return filter_valid_changes(changes).selectExpr(
        *LINK_KEYS, "changed_at", "change_id", "change_kind = 'add' AS present"
    )


def build_initial_link_states(links: DataFrame) -> DataFrame:
    """Convert snapshot links to states that are marked present and sort before any change."""
    return clean_links(links).selectExpr(
        *LINK_KEYS,
        "CAST(null AS timestamp) AS changed_at",
        "CAST(null AS bigint) AS change_id",
        "true AS present"
    )


def resolve_link_state_updates(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the link states to upsert for a batch of changes, with `was_present` from the prior state."""
    latest_changes = (
        changes_to_link_states(changes)
        .groupBy(*LINK_KEYS)
        .agg(F.expr("max(struct(changed_at, change_id, present)) AS last"))
    )
    current_states = states.selectExpr(
        *LINK_KEYS, "struct(changed_at, change_id, present) AS known"
    )
    updates = prefiltered_left_join(latest_changes, current_states, LINK_KEYS).filter(
        "known IS NULL OR known.changed_at IS NULL OR last > known"
    )
    return updates.selectExpr(
        *LINK_KEYS, "last.*", "coalesce(known.present, false) AS was_present"
    )


def filter_valid_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.filter(
        "user_id IS NOT NULL AND friends IS NOT NULL AND uploaded_at IS NOT NULL"
    )


def explode_uploads(uploads: DataFrame) -> DataFrame:
    """Explode valid uploads into distinct (upload_id, user_id, friend_id) rows, without nulls or self-links."""
    entries = filter_valid_uploads(uploads).selectExpr(
        "upload_id", "user_id", "explode(friends) AS friend_id"
    )
    return entries.filter("user_id <> friend_id").distinct()


def diff_links(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return (user_id, friend_id, change_kind) for the adds and removes that turn `old` into `new`.

    A single aggregation deduplicates and compares the two sides.
    """
    tagged_links = (
        filter_valid_links(old)
        .selectExpr("*", "1 AS side")
        .union(filter_valid_links(new).selectExpr("*", "2 AS side"))
    )
    side_masks = tagged_links.groupBy(*LINK_KEYS).agg(F.bit_or("side").alias("sides"))
    return side_masks.filter("sides <> 3").selectExpr(
        *LINK_KEYS, "if(sides = 2, 'add', 'remove') AS change_kind"
    )
