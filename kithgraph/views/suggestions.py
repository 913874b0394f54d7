"""Friend suggestions maintained incrementally from a link change log.

Adding or removing a friendship between x and y only changes the common-friend counts of x with y's friends,
and of y with x's friends. These pairs are recounted and merged into the stored top-k lists. Any candidate
excluded from a full list ranked below its last entry, so a merged list is correct unless its last entry now
ranks below that previous cutoff. Only the users with such lists have their suggestions recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators.links import (
    LINK_KEYS,
    PAIR_KEYS,
    symmetrize_pairs,
    get_distinct_pairs,
    friend_counts,
    friendships,
)
from kithgraph.operators.matching import (
    MIN_COMMON_FRIENDS,
    suggest_friends,
    rank_candidates,
    suggest_friends_for_users,
)
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize, measure
from kithgraph.plans.skew import join_many, skew_join, join_endpoints
from kithgraph.views.links import LinkStateView

_RANK_KEYS = ["user_id", "suggestion_rank"]
_OLD_COLUMN_NAMES = {"suggested_id": "old_suggested_id", "common_count": "old_count"}


def _recount_common_friends(pairs: DataFrame, network: Network) -> DataFrame:
    """Return (user_id, friend_id, common_count) in both directions for pairs eligible as suggestions.

    Only the shorter friend list of each pair is expanded.
    """
    existing_friendships = materialize(
        network.friendships.join(pairs, PAIR_KEYS, "left_semi")
    )
    pairs_with_counts = join_endpoints(
        pairs.join(existing_friendships, PAIR_KEYS, "left_anti"), network.counts
    )
    endpoints_expr = "if(friend_count_a <= friend_count_b, array(user_a, user_b), array(user_b, user_a))"
    oriented_pairs = materialize(
        pairs_with_counts.selectExpr(
            f"{endpoints_expr}[0] AS user_id", f"{endpoints_expr}[1] AS other_id"
        )
    )
    expanded_pairs = join_many(oriented_pairs, network.links, ["user_id"])
    probes = materialize(
        expanded_pairs.selectExpr(
            "other_id AS user_id", "friend_id", "user_id AS user_b"
        )
    )
    common_counts = (
        probes.join(network.links, LINK_KEYS)
        .groupBy(F.expr("user_id AS user_a"), "user_b")
        .count()
    )
    return symmetrize_pairs(
        common_counts.filter(f"count >= {MIN_COMMON_FRIENDS}"), "count AS common_count"
    )


class Suggestions(LinkStateView):
    """(user_id, suggestion_rank, suggested_id, common_count), always equal to a full `suggest_friends` run.

    `apply` returns the changed ranks with their old_suggested_id and old_count. Friendships and friend counts
    are also stored, so a small batch scans the network but shuffles only the affected subgraph.
    """

    # If a batch changes more than this fraction of the friendships, a full recompute is cheaper.
    search_share = 0.02
    # Pairing a user's many changes with all their friends can be quadratic, so above this limit
    # those friends' suggestions are recomputed instead.
    few_changes = 8

    def __init__(self, spark: SparkSession, path: str, count: int = 10):
        super().__init__(spark, path, count=count, layout=2)
        self._count = count

    def _network(self) -> Network:
        return Network.of_tables(
            self.store.read("friendships"), self.store.read("counts")
        )

    def _start(self, links: DataFrame) -> None:
        self._store_links(links)
        stored_friendships = self.store.create(
            "friendships", friendships(self._present_links()), PAIR_KEYS
        )
        self.store.create(
            "counts", friend_counts(symmetrize_pairs(stored_friendships)), ["user_id"]
        )
        self.store.create(
            "suggestions", suggest_friends(self._network(), self._count), _RANK_KEYS
        )

    def _apply(self, changes: DataFrame) -> DataFrame:
        changed_friendships = self._follow(changes)
        network = self._network()
        if not (change_count := changed_friendships.count()):
            old_suggestions = new_suggestions = self.result().limit(0)
        elif change_count > self.search_share * self.store.row_bound("friendships"):
            old_suggestions = self.result()
            new_suggestions = suggest_friends(network, self._count)
        else:
            old_suggestions, new_suggestions = self._old_and_new_around(
                changed_friendships, network
            )
        comparison = old_suggestions.withColumnsRenamed(_OLD_COLUMN_NAMES).join(
            new_suggestions, _RANK_KEYS, "full"
        )
        changed_ranks = comparison.filter(
            "NOT (old_suggested_id <=> suggested_id AND old_count <=> common_count)"
        )
        return self.store.upsert(
            "suggestions", changed_ranks, deleted="suggested_id IS NULL"
        )

    def _follow(self, changes: DataFrame) -> DataFrame:
        """Update the stored links, friendships and counts, and return the added or removed friendships."""
        changed_pairs = materialize(
            get_distinct_pairs(
                self._merge(changes).filter("present <> was_present"), *LINK_KEYS
            )
        )
        new_friendships = friendships(
            self._present_links().join(
                symmetrize_pairs(changed_pairs), LINK_KEYS, "left_semi"
            )
        )
        old_friendships = self.store.read("friendships").join(
            changed_pairs, PAIR_KEYS, "left_semi"
        )
        signed_pairs = new_friendships.selectExpr("*", "1L AS growth").union(
            old_friendships.selectExpr("*", "-1L")
        )
        net_changes = (
            signed_pairs.groupBy(*PAIR_KEYS)
            .agg(F.sum("growth").alias("growth"))
            .filter("growth <> 0")
        )
        changed_friendships = self.store.upsert(
            "friendships", net_changes, deleted="growth < 0"
        )
        count_deltas = (
            symmetrize_pairs(changed_friendships, "growth")
            .groupBy("user_id")
            .agg(F.sum("growth").alias("friend_count"))
        )
        self._add_to("counts", ["user_id"], count_deltas)
        return changed_friendships.select(*PAIR_KEYS)

    def _shaken(
        self, changed_friendships: DataFrame, network: Network
    ) -> tuple[DataFrame, DataFrame]:
        """Return the pairs whose ranking may have changed, and the users with too many such pairs to enumerate."""
        changed_links = symmetrize_pairs(changed_friendships)
        high_churn_users = (
            friend_counts(changed_links)
            .filter(f"friend_count > {self.few_changes}")
            .selectExpr("user_id AS friend_id")
        )
        high_churn_users = materialize(high_churn_users)
        old_and_new_links = network.links.union(changed_links)
        low_churn_links = skew_join(
            changed_links, high_churn_users, ["friend_id"], "left_anti"
        ).withColumnRenamed("user_id", "other_id")
        candidate_pairs = (
            skew_join(old_and_new_links, materialize(low_churn_links), ["friend_id"])
            .select("user_id", "other_id")
            .union(changed_friendships)
        )
        affected_pairs = materialize(
            get_distinct_pairs(candidate_pairs, "user_id", "other_id")
        )
        return affected_pairs, skew_join(
            old_and_new_links, high_churn_users, ["friend_id"], "left_semi"
        ).select("user_id")

    def _old_and_new_around(
        self, changed_friendships: DataFrame, network: Network
    ) -> tuple[DataFrame, DataFrame]:
        affected_pairs, high_churn_neighbors = self._shaken(
            changed_friendships, network
        )
        affected_users = materialize(
            symmetrize_pairs(affected_pairs)
            .select("user_id")
            .union(high_churn_neighbors)
            .distinct()
        )
        old_suggestions = materialize(
            self.result().join(affected_users, "user_id", "left_semi")
        )
        old_candidates = old_suggestions.selectExpr(
            "user_id", "suggested_id AS friend_id", "common_count"
        )
        candidates = old_candidates.join(
            symmetrize_pairs(affected_pairs), LINK_KEYS, "left_anti"
        ).union(_recount_common_friends(affected_pairs, network))
        new_suggestions = materialize(rank_candidates(candidates, self._count))

        old_cutoffs, new_cutoffs = (
            df.filter(f"suggestion_rank = {self._count}")
            for df in (old_suggestions, new_suggestions)
        )
        meets_cutoff_expr = "(-common_count, suggested_id) <= (-old_count, old_suggested_id) AND suggested_id IS NOT NULL"
        below_cutoff = (
            old_cutoffs.withColumnsRenamed(_OLD_COLUMN_NAMES)
            .join(new_cutoffs, _RANK_KEYS, "left")
            .filter(f"NOT ({meets_cutoff_expr})")
        )
        users_to_recompute, metrics = measure(
            below_cutoff.select("user_id").union(high_churn_neighbors).distinct(),
            size="count(*)",
        )
        if metrics["size"]:
            new_suggestions = new_suggestions.join(
                users_to_recompute, "user_id", "left_anti"
            ).union(suggest_friends_for_users(network, users_to_recompute, self._count))
        return old_suggestions, new_suggestions

    def result(self) -> DataFrame:
        return self.store.read("suggestions")
