"""Point-in-time queries against the friend lists as of each request's timestamp.

Each requested pair starts from all ids that both users have ever listed. Most of these links never
change. For those that do, the gaps (periods when the link is absent) form one event timeline per
pair. Requests read a running total over it, so a frequently requested pair is computed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.links import (
    LINK_KEYS,
    PAIR_KEYS,
    friendships,
    canonical_pair_sql,
)
from kithgraph.operators.mutual import add_pair_placeholders, intersect_friend_lists
from kithgraph.plans.ordered import add_preceding_aggregates
from kithgraph.plans.scratch import materialize, measure, share
from kithgraph.plans.skew import join_many, skew_join

# Up to this many periods, a link's full history is joined to every pair that depends on the link.
_MAX_LOW_CHURN_PERIODS = 8


def _build_gap_events(periods: DataFrame) -> DataFrame:
    """Convert validity periods to (user_id, friend_id, at, gap) events.

    `gap` is 1 when a link becomes absent and -1 when it becomes present. A null `at` marks the start
    of the history.
    """
    changed_periods = periods.filter("valid_from IS NOT NULL OR valid_to IS NOT NULL")
    boundary_events_sql = """stack(3,
        null, int(period_no = 1 AND valid_from IS NOT NULL),
        valid_from, -int(valid_from IS NOT NULL),
        valid_to, int(valid_to IS NOT NULL)
    ) AS (at, gap)"""
    return changed_periods.selectExpr(*LINK_KEYS, boundary_events_sql).filter(
        "gap <> 0"
    )


def _get_gaps_at_request_times(
    required_links: DataFrame, request_times: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Sample each required link at its pair's `request_times` and return the gap deltas between samples."""
    gaps = skew_join(
        gaps, required_links.select(*LINK_KEYS).distinct(), LINK_KEYS, "left_semi"
    )
    # Gap events have a null user_a, so they sort before samples with the same timestamp.
    timeline = join_many(required_links, request_times, PAIR_KEYS).unionByName(
        gaps, allowMissingColumns=True
    )
    samples = add_preceding_aggregates(
        timeline, LINK_KEYS, ["at", *PAIR_KEYS], {"missing": ("sum", "gap")}
    ).filter("user_a IS NOT NULL")
    previous_sample_agg = {"before": ("max", "struct(at, missing)")}
    with_previous = add_preceding_aggregates(
        samples.fillna({"missing": 0}),
        [*PAIR_KEYS, *LINK_KEYS],
        ["at"],
        previous_sample_agg,
    )
    return with_previous.selectExpr(
        *required_links.columns, "at", "missing - coalesce(before.missing, 0) AS gap"
    )


def _get_gaps_adaptively(
    required_links: DataFrame, requests: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Return each required link's gap events, in full or sampled at request times, whichever is cheaper."""
    request_times = materialize(requests.select(*PAIR_KEYS, "at").distinct())
    request_counts = share(
        request_times.groupBy(*PAIR_KEYS).agg(F.count("*").alias("looks"))
    )
    event_counts = share(gaps.groupBy(*LINK_KEYS).agg(F.count("*").alias("turns")))
    links_with_counts = materialize(
        skew_join(
            skew_join(required_links, event_counts, LINK_KEYS),
            request_counts,
            PAIR_KEYS,
        )
    )
    high_churn_sql = f"turns > greatest(looks, {2 * _MAX_LOW_CHURN_PERIODS})"
    full_gaps = join_many(
        links_with_counts.filter(f"NOT {high_churn_sql}").select(
            *required_links.columns
        ),
        gaps,
        LINK_KEYS,
    )
    sampled_gaps = _get_gaps_at_request_times(
        share(links_with_counts.filter(high_churn_sql).select(*required_links.columns)),
        request_times,
        gaps,
    )
    return full_gaps.unionByName(sampled_gaps)


def _steps(gaps: DataFrame) -> DataFrame:
    """Return the events where a pair loses (`step` -1) or regains (1) a shared_id, from its two links' gaps."""
    group_keys = [*PAIR_KEYS, "shared_id"]
    net_gaps = gaps.groupBy(*group_keys, "at").agg(F.sum("gap").alias("gap"))
    running_totals = add_preceding_aggregates(
        net_gaps, group_keys, ["at"], {"missing": ("sum", "gap")}
    ).fillna({"missing": 0})
    return running_totals.selectExpr(
        *group_keys, "at", "int(missing + gap = 0) - int(missing = 0) AS step"
    ).filter("step <> 0")


def count_mutual_friends_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return (request_id, reciprocal, common_count) as of each requested_at.

    `history` is the output of `build_link_history`.
    """
    periods, metrics = measure(history, most="coalesce(max(period_no), 0)")
    valid_requests = share(
        requests.filter("user_id <> other_id AND requested_at IS NOT NULL")
        .selectExpr(
            "request_id",
            *canonical_pair_sql("user_id", "other_id"),
            "requested_at AS at",
        )
        .distinct()
    )
    pairs = share(valid_requests.select(*PAIR_KEYS).distinct())
    all_time_links = periods.filter("period_no = 1").select(*LINK_KEYS)
    # A shared_id requires a link from each user. A null shared_id represents the two links between them.
    shared = add_pair_placeholders(
        intersect_friend_lists(pairs, all_time_links),
        friendships(all_time_links).join(pairs, PAIR_KEYS, "left_semi"),
    )
    shared = materialize(shared.withColumnRenamed("friend_id", "shared_id"))
    required_links_sql = "stack(2, user_a, coalesce(shared_id, user_b), user_b, coalesce(shared_id, user_a))"
    required_links = shared.selectExpr(
        "*", f"{required_links_sql} AS (user_id, friend_id)"
    )
    gaps = share(_build_gap_events(periods))
    pair_gaps = (
        _get_gaps_adaptively(required_links, valid_requests, gaps)
        if metrics["most"] > _MAX_LOW_CHURN_PERIODS
        else join_many(required_links, gaps, LINK_KEYS)
    )

    deltas = (
        _steps(pair_gaps)
        .union(shared.selectExpr("*", "null AS at", "1 AS step"))
        .groupBy(*PAIR_KEYS, "at")
        .agg(
            F.expr("sum(if(shared_id IS NULL, step, 0)) AS own_step"),
            F.expr("sum(step) AS step"),
        )
    )
    # Deltas have a null request_id, so they sort before requests with the same timestamp.
    timeline = valid_requests.unionByName(deltas, allowMissingColumns=True)
    running_total_aggs = {
        "own": ("sum", "own_step"),
        "others": ("sum", "step - own_step"),
    }
    request_totals = add_preceding_aggregates(
        timeline, PAIR_KEYS, ["at", "request_id"], running_total_aggs
    ).filter("request_id IS NOT NULL")
    return request_totals.selectExpr(
        "request_id", "own <=> 1 AS reciprocal", "coalesce(others, 0) AS common_count"
    )
