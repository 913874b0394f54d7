"""Views maintained from a link changelog. Changes may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.changes import (
    resolve_link_state_updates,
    build_initial_link_states,
    get_rejected_changes,
)
from kithgraph.operators.links import (
    LINK_KEYS,
    PAIR_KEYS,
    symmetrize_pairs,
    get_distinct_pairs,
    friend_counts,
    build_friend_pairs,
)
from kithgraph.operators.mutual import (
    intersect_friend_lists,
    count_mutual_friends,
    build_mutual_rows,
    build_mutual_rows_for_pairs,
)
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import prefiltered_left_join, skew_join
from kithgraph.views.base import MaterializedView


class LinkStateView(MaterializedView):
    """Base class for views that store the state of every link alongside their own result."""

    def _store_links(self, links_df: DataFrame) -> None:
        self.store.create("links", build_initial_link_states(links_df), LINK_KEYS)

    def _present_links(self) -> DataFrame:
        return self.store.read("links").filter("present").select(*LINK_KEYS)

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        """Upsert the link states resolved from the changes and return them with `was_present`."""
        return self.store.upsert(
            "links", resolve_link_state_updates(self.store.read("links"), changes_df)
        )


class LinkTable(LinkStateView):
    """View of active links as (user_id, friend_id, change_id), where change_id is the add that set the state."""

    def _start(self, links_df: DataFrame) -> None:
        self._store_links(links_df)
        schema = (
            "change_id bigint, user_id bigint, friend_id bigint, change_kind string,"
            " changed_at timestamp, received_at timestamp, reason string"
        )
        self.store.declare("quarantine", schema, ["change_id"])

    def _apply(self, changes_df: DataFrame) -> DataFrame:
        self.store.upsert(
            "quarantine",
            get_rejected_changes(changes_df).join(
                self.quarantine(), "change_id", "left_anti"
            ),
        )
        return self._merge(changes_df)

    def result(self) -> DataFrame:
        return (
            self.store.read("links").filter("present").select(*LINK_KEYS, "change_id")
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid changes with their rejection reasons."""
        return self.store.read("quarantine")


class FriendCounts(LinkStateView):
    """View of (user_id, friend_count, net_change), where net_change is relative to the initial snapshot."""

    def _start(self, links_df: DataFrame) -> None:
        self._store_links(links_df)
        counts_df = friend_counts(self._present_links()).selectExpr(
            "*", "0L AS net_change"
        )
        self.store.create("counts", counts_df, ["user_id"])

    def _apply(self, changes_df: DataFrame) -> DataFrame:
        net_change = F.expr("sum(int(present) - int(was_present))")
        deltas_df = (
            self._merge(changes_df)
            .groupBy("user_id")
            .agg(net_change.alias("friend_count"), net_change.alias("net_change"))
        )
        return self._add_to("counts", ["user_id"], deltas_df)

    def result(self) -> DataFrame:
        return self.store.read("counts")


def _get_links_for_pairs(pairs_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Materialize only the links of users in `pairs_df`, so downstream steps avoid processing the full graph."""
    users_df = materialize(
        pairs_df.selectExpr("explode(array(user_a, user_b)) AS user_id").distinct()
    )
    return materialize(skew_join(links_df, users_df, ["user_id"], "left_semi"))


class MutualCounts(LinkStateView):
    """View of (user_a, user_b, mutual_count) for every pair. `apply` also returns old_count for changed rows."""

    # A batch that adds or removes more than this fraction of the links affects so many pairs that a
    # full recompute is the cheaper way to find the changed counts.
    recount_share = 0.02

    def _start(self, links_df: DataFrame) -> None:
        self._store_links(links_df)
        self.store.create(
            "counts",
            count_mutual_friends(build_mutual_rows(self._present_links())),
            PAIR_KEYS,
        )

    def _apply(self, changes_df: DataFrame) -> DataFrame:
        changed_links_df = (
            self._merge(changes_df).filter("present <> was_present").select(*LINK_KEYS)
        )
        old_counts_df = self.result().withColumnRenamed("mutual_count", "old_count")
        if changed_links_df.count() > self.recount_share * self.store.row_bound(
            "links"
        ):
            comparison_df = old_counts_df.join(
                count_mutual_friends(build_mutual_rows(self._present_links())),
                PAIR_KEYS,
                "full",
            )
        else:
            comparison_df = self._recount_around(changed_links_df, old_counts_df)
        changed_counts_df = comparison_df.filter("NOT old_count <=> mutual_count")
        return self.store.upsert(
            "counts", changed_counts_df, deleted="mutual_count IS NULL"
        )

    def _recount_around(
        self, changed_links_df: DataFrame, old_counts_df: DataFrame
    ) -> DataFrame:
        """Return old and new counts for only the pairs that the added or removed links could affect.

        A link from u to w affects the pair (u, w) and every pair (u, v) where v is linked to both.
        """
        direct_pairs_df = materialize(
            prefiltered_left_join(
                get_distinct_pairs(changed_links_df, *LINK_KEYS),
                old_counts_df,
                PAIR_KEYS,
            )
        )
        neighbors_df = _get_links_for_pairs(
            direct_pairs_df,
            symmetrize_pairs(
                old_counts_df.union(direct_pairs_df.filter("old_count IS NULL"))
            ),
        )
        neighbor_pairs_df = get_distinct_pairs(
            intersect_friend_lists(changed_links_df.toDF(*PAIR_KEYS), neighbors_df),
            "user_a",
            "friend_id",
        )
        affected_pairs_df = materialize(
            neighbor_pairs_df.union(direct_pairs_df.select(*PAIR_KEYS)).distinct()
        )

        links_df = _get_links_for_pairs(affected_pairs_df, self._present_links())
        active_pairs_df = materialize(
            build_friend_pairs(links_df).join(affected_pairs_df, PAIR_KEYS, "left_semi")
        )
        return prefiltered_left_join(affected_pairs_df, old_counts_df, PAIR_KEYS).join(
            count_mutual_friends(
                build_mutual_rows_for_pairs(active_pairs_df, links_df)
            ),
            PAIR_KEYS,
            "left",
        )

    def result(self) -> DataFrame:
        return self.store.read("counts")
