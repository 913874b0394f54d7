"""Links and profile records for all accounts, with support for erasing accounts flagged as fake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.links import LINK_KEYS, clean_links
from kithgraph.plans.scratch import materialize, measure
from kithgraph.plans.skew import skew_join, join_endpoints
from kithgraph.views.base import MaterializedView

_ERASURE_STATS_SCHEMA = "user_id bigint, erased boolean, links_removed bigint, links_left bigint, records_removed bigint"


class AccountErasures(MaterializedView):
    """View of (user_id, erased, links_removed, links_left, records_removed) for erased users and those who listed them.

    Initialize it with links and profile records. Each batch holds the current review verdicts as
    (user_id, is_fake); erasure is irreversible. Both tables are rewritten rather than soft-deleted from,
    so no active file contains an erased row. To purge old versions too, delete `store.superseded_folders()`.
    """

    def _start(self, links_df: DataFrame, records_df: DataFrame) -> None:
        self.store.create("links", clean_links(links_df), LINK_KEYS)
        self.store.create("records", records_df, ["record_id"])
        self.store.declare("losses", _ERASURE_STATS_SCHEMA, ["user_id"])

    def _apply(self, verdicts_df: DataFrame) -> DataFrame:
        fake_users_df = (
            verdicts_df.filter("is_fake AND user_id IS NOT NULL")
            .selectExpr("user_id", "true AS erased")
            .distinct()
        )
        fake_users_df, metrics = measure(
            fake_users_df.join(self.result().filter("erased"), "user_id", "left_anti"),
            size="count(*)",
        )
        if not metrics["size"]:
            return self.result().limit(0)
        stats_df = fake_users_df.join(
            self._erase_links(fake_users_df), "user_id", "full"
        )
        stats_df = stats_df.join(self._erase_records(fake_users_df), "user_id", "left")
        previous_stats_df = self.result().select(
            "user_id", F.struct("*").alias("earlier")
        )
        totals_df = stats_df.join(previous_stats_df, "user_id", "left").selectExpr(
            "user_id",
            "erased IS NOT NULL AS erased",
            "coalesce(earlier.links_removed, 0) + coalesce(links_removed, 0) AS links_removed",
            "coalesce(links_left, 0) AS links_left",
            "coalesce(earlier.records_removed, 0) + coalesce(records_removed, 0) AS records_removed",
        )
        return self.store.upsert("losses", totals_df)

    def _erase_links(self, fake_users_df: DataFrame) -> DataFrame:
        """Delete links from or to fake users and return (user_id, links_removed, links_left) for affected users."""
        joined_df = join_endpoints(self.links(), fake_users_df, "left", LINK_KEYS)
        flagged_df = materialize(
            joined_df.selectExpr(
                *LINK_KEYS, "coalesce(erased_a, erased_b, false) AS removed"
            )
        )
        self.store.create(
            "links", flagged_df.filter("NOT removed").select(*LINK_KEYS), LINK_KEYS
        )
        count_exprs = F.expr("count_if(removed) AS links_removed"), F.expr(
            "count_if(NOT removed) AS links_left"
        )
        return (
            flagged_df.groupBy("user_id").agg(*count_exprs).filter("links_removed > 0")
        )

    def _erase_records(self, fake_users_df: DataFrame) -> DataFrame:
        """Delete all records of fake users, including superseded ones, and return (user_id, records_removed)."""
        records_df = self.records()
        retained_df = skew_join(records_df, fake_users_df, ["user_id"], "left_anti")
        self.store.create(
            "records", retained_df.select(*records_df.columns), ["record_id"]
        )
        counts_df = records_df.groupBy("user_id").agg(
            F.count("*").alias("records_removed")
        )
        return counts_df.join(fake_users_df, "user_id", "left_semi")

    def links(self) -> DataFrame:
        return self.store.read("links")

    def records(self) -> DataFrame:
        return self.store.read("records")

    def result(self) -> DataFrame:
        return self.store.read("losses")
