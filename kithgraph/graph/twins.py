"""Twin reduction for clique search. Twins are popular users with the same closed neighborhood of popular users.

Among popular users, a maximal clique contains either all of a twin group or none of it. A search can therefore
keep a few representatives, prune the rest (`spares`) and restore them afterwards. This reduces a twin group of
any size to a few users, regardless of each member's non-popular friends.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.formats import id_list
from kithgraph.operators.links import PAIR_KEYS, symmetrize_pairs
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize, measure, share
from kithgraph.plans.skew import skew_join, join_endpoints
from kithgraph.settings import POPULAR_FRIEND_COUNT


class TwinGroups:
    """Groups of more than `keep` twins in a network, identified by a 128-bit hash of their neighborhood."""

    def __init__(self, network: Network, keep: int):
        threshold = POPULAR_FRIEND_COUNT.get(network.counts.sparkSession)
        self._users = network.counts.withColumn(
            "popular", F.col("friend_count") > threshold
        )
        self._popular = share(
            self._users.filter("popular").select("user_id", "popular")
        )
        links = symmetrize_pairs(
            join_endpoints(network.friendships, self._popular).select(*PAIR_KEYS)
        )
        hash_exprs = (
            f"bit_xor(xxhash64({seed}, friend_id)) ^ xxhash64({seed}, user_id)"
            for seed in (1, 2)
        )
        neighborhood_hashes = links.groupBy("user_id").agg(
            F.expr(f"array({', '.join(hash_exprs)}) AS circle")
        )
        # Twins form a clique, so with m friendships a group has at most about sqrt(2m) members.
        groups = neighborhood_hashes.groupBy("circle").agg(
            F.expr("sort_array(collect_list(user_id)) AS twins")
        )
        representatives = groups.selectExpr(
            "twins[0] AS user_id", f"slice(twins, {keep + 1}, size(twins)) AS spares"
        )
        self._leaders, stats = measure(
            representatives.filter("size(spares) > 0"), sets="count(*)"
        )
        self._any = stats["sets"] > 0

    def users(self) -> DataFrame:
        """Return (user_id, friend_count, popular, spare) for every user with a friend."""
        if not self._any:
            return self._users.withColumn("spare", F.lit(False))
        pruned_users = self._leaders.selectExpr(
            "explode(spares) AS user_id", "true AS spare"
        )
        return materialize(
            self._users.join(pruned_users, "user_id", "left").fillna(False, ["spare"])
        )

    def unfold(self, cliques: DataFrame) -> DataFrame:
        """Return sorted `members` of distinct (low, members) rows, restoring pruned twins where `low` is popular."""
        if self._any:
            flagged = skew_join(
                cliques, self._popular.toDF("low", "popular"), ["low"], "left"
            )
            hashed = flagged.filter("popular").withColumn(
                "digest", F.unhex(F.sha2(id_list(F.col("members")), 256))
            )
            exploded = hashed.selectExpr("low", "digest", "explode(members) AS user_id")
            members_agg = F.expr(
                "collect_list(user_id) || flatten(collect_list(spares)) AS members"
            )
            restored = (
                skew_join(exploded, self._leaders, ["user_id"], "left")
                .groupBy("low", "digest")
                .agg(members_agg)
            )
            cliques = (
                flagged.filter("popular IS NULL")
                .select("members")
                .union(restored.select("members"))
            )
        return cliques.selectExpr("sort_array(members) AS members")
