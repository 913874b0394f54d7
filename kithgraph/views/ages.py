"""Views of each user's maximum friend age, updated incrementally as links or profiles change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators.ages import add_friend_ages, compute_max_age_by_user
from kithgraph.operators.links import LINK_KEYS
from kithgraph.operators.profiles import get_latest_records, add_ages
from kithgraph.plans.scratch import materialize, share
from kithgraph.plans.skew import prefiltered_left_join, skew_join
from kithgraph.views.links import LinkStateView


class _MaxFriendAges(LinkStateView):
    """View of (user_id, max_friend_age) on the `as_of` date. `apply` also returns old_max_age for changed rows."""

    def __init__(self, spark: SparkSession, path: str, as_of: date):
        super().__init__(spark, path, as_of=as_of.isoformat())
        self.as_of = as_of

    def _start(self, links_df: DataFrame, records_df: DataFrame | None = None) -> None:
        self._store_links(links_df)
        self.store.declare(
            "ages", "user_id bigint, record_id bigint, age bigint", ["user_id"]
        )
        if records_df is not None:
            self.store.upsert("ages", self._latest_ages(records_df))
        self.store.create(
            "max_ages", self._from_lists(self._present_links()), ["user_id"]
        )

    def _latest_ages(self, records_df: DataFrame) -> DataFrame:
        return add_ages(get_latest_records(records_df), self.as_of).select(
            "user_id", "record_id", "age"
        )

    def _with_ages(self, links_df: DataFrame) -> DataFrame:
        return add_friend_ages(
            links_df, self.store.read("ages").select("user_id", "age")
        )

    def _from_lists(self, links_df: DataFrame) -> DataFrame:
        return compute_max_age_by_user(self._with_ages(links_df))

    def _revise(self, age_changes_df: DataFrame) -> DataFrame:
        """Update the maximums from (user_id, gained, lost, shrank): ages added to and removed from friend lists.

        An added age only needs to be compared with the stored maximum. A friend list is rescanned only
        if a removed entry may have been the maximum and no added age is at least as high.
        """
        user_changes_df = age_changes_df.groupBy("user_id").agg(
            *(F.max(name).alias(name) for name in ("gained", "lost", "shrank"))
        )
        existing_df = self.result().selectExpr(
            "user_id", "max_friend_age AS old_max_age", "true AS was_stored"
        )
        needs_recompute_sql = "shrank AND lost <=> old_max_age AND NOT coalesce(gained >= old_max_age, false) AS in_doubt"
        affected_df = materialize(
            prefiltered_left_join(
                share(user_changes_df), existing_df, ["user_id"]
            ).selectExpr("*", needs_recompute_sql)
        )

        passthrough_columns = ["user_id", "old_max_age", "was_stored"]
        invalidated_df = affected_df.filter("in_doubt").select(*passthrough_columns)
        links_df = skew_join(
            self._present_links(),
            invalidated_df.select("user_id"),
            ["user_id"],
            "left_semi",
        )
        recomputed_df = invalidated_df.join(
            self._from_lists(links_df).selectExpr("*", "true AS lists_anyone"),
            "user_id",
            "left",
        )
        incremental_df = affected_df.filter("NOT in_doubt").selectExpr(
            *passthrough_columns, "greatest(old_max_age, gained)", "true"
        )
        changed_df = recomputed_df.union(incremental_df).filter(
            "NOT (max_friend_age <=> old_max_age AND lists_anyone <=> was_stored)"
        )
        return self.store.upsert("max_ages", changed_df, deleted="lists_anyone IS NULL")

    def result(self) -> DataFrame:
        return self.store.read("max_ages")


class MaxFriendAgesByLinks(_MaxFriendAges):
    """Maximum friend ages, initialized from links and profile records and updated from link changes."""

    def _apply(self, changes_df: DataFrame) -> DataFrame:
        changed_links_df = (
            self._merge(changes_df)
            .filter("present <> was_present")
            .select(*LINK_KEYS, "present")
        )
        return self._revise(
            self._with_ages(changed_links_df).selectExpr(
                "user_id",
                "if(present, age, null) AS gained",
                "if(present, null, age) AS lost",
                "NOT present AS shrank",
            )
        )


class MaxFriendAgesByProfiles(_MaxFriendAges):
    """Maximum friend ages, initialized from links and updated from profile records."""

    def _apply(self, records_df: DataFrame) -> DataFrame:
        existing_df = self.store.read("ages").toDF(
            "user_id", "old_record_id", "old_age"
        )
        updates_df = prefiltered_left_join(
            self._latest_ages(records_df), existing_df, ["user_id"]
        ).filter("coalesce(record_id > old_record_id, true)")
        age_changes_df = (
            self.store.upsert("ages", updates_df)
            .filter("NOT age <=> old_age")
            .selectExpr(
                "user_id AS friend_id",
                "age AS gained",
                "old_age AS lost",
                "old_age IS NOT NULL AS shrank",
            )
        )
        return self._revise(
            skew_join(self._present_links(), age_changes_df, ["friend_id"])
        )
