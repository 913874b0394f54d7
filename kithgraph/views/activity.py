"""User activity views: daily totals, add bursts, reciprocal adds and answered requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators.changes import filter_valid_adds
from kithgraph.operators.history import match_reciprocal_adds
from kithgraph.operators.links import (
    LINK_KEYS,
    PAIR_KEYS,
    clean_links,
    get_distinct_pairs,
    canonical_pair_sql,
)
from kithgraph.operators.requests import answer_requests
from kithgraph.plans.scratch import share
from kithgraph.plans.skew import skew_join
from kithgraph.views.base import MaterializedView

DAY_KIND_KEYS = ["change_day", "change_kind"]
USER_WINDOW_KEYS = ["user_id", "window_start"]


class DailyChanges(MaterializedView):
    """View of change_count, user_count and late_count by change_day and change_kind.

    Input must be deduplicated across batches. Each row holds either a change_id with its `late`
    flag, or a user_id.
    """

    def _start(self) -> None:
        schema = "change_day date, change_kind string, change_count bigint, user_count bigint, late_count bigint"
        self.store.declare("days", schema, DAY_KIND_KEYS)

    def _apply(self, batch_df: DataFrame) -> DataFrame:
        deltas_df = batch_df.groupBy(*DAY_KIND_KEYS).agg(
            F.count("change_id").alias("change_count"),
            F.count("user_id").alias("user_count"),
            F.count_if("late").alias("late_count"),
        )
        return self._add_to("days", DAY_KIND_KEYS, deltas_df)

    def result(self) -> DataFrame:
        return self.store.read("days")


class AddBursts(MaterializedView):
    """View of (user_id, window_start, added_count) for windows in which a user added at least `min_adds` friends.

    Input rows are (user_id, window_start, friend_id) and must be deduplicated across batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_adds: int = 10, **window_options: str
    ):
        super().__init__(spark, path, min_adds=min_adds, **window_options)
        self.min_adds = min_adds

    def _start(self) -> None:
        for table in ("windows", "alerts"):
            self.store.declare(
                table,
                "user_id bigint, window_start timestamp, added_count bigint",
                USER_WINDOW_KEYS,
            )

    def _apply(self, adds_df: DataFrame) -> DataFrame:
        deltas_df = adds_df.groupBy(*USER_WINDOW_KEYS).agg(
            F.count("*").alias("added_count")
        )
        totals_df = self._add_to("windows", USER_WINDOW_KEYS, deltas_df)
        return self.store.upsert(
            "alerts", totals_df.filter(F.col("added_count") >= self.min_adds)
        )

    def result(self) -> DataFrame:
        return self.store.read("alerts")


class ReciprocalAdds(MaterializedView):
    """View of each add with its first reciprocal add within `hours`, or nulls while unmatched.

    A stream-stream outer join would buffer unmatched adds until the watermark passed and drop late
    rows. This view stores them immediately and rematches them whenever their pair gets another add.
    """

    def __init__(self, spark: SparkSession, path: str, hours: int = 168):
        super().__init__(spark, path, hours=hours)
        self.hours = hours

    def _start(self) -> None:
        schema = (
            "change_id bigint, user_id bigint, friend_id bigint, changed_at timestamp,"
            " return_change_id bigint, returned_at timestamp"
        )
        self.store.declare("adds", schema, ["change_id"])

    def _apply(self, changes_df: DataFrame) -> DataFrame:
        incoming_df = filter_valid_adds(changes_df)
        existing_df = self.store.read("adds").selectExpr(
            "*", *canonical_pair_sql(*LINK_KEYS)
        )
        affected_df = skew_join(
            existing_df,
            get_distinct_pairs(incoming_df, *LINK_KEYS),
            PAIR_KEYS,
            "left_semi",
        ).selectExpr(
            *incoming_df.columns, "return_change_id AS old_return_id", "true AS known"
        )
        adds_df = (
            incoming_df.unionByName(affected_df, allowMissingColumns=True)
            .groupBy(*incoming_df.columns)
            .agg(
                F.max("old_return_id").alias("old_return_id"),
                F.max("known").alias("known"),
            )
        )
        matched_df = match_reciprocal_adds(share(adds_df), self.hours)
        changed_df = matched_df.filter(
            "known IS NULL OR NOT return_change_id <=> old_return_id"
        )
        return self.store.upsert("adds", changed_df.drop("old_return_id", "known"))

    def result(self) -> DataFrame:
        return self.store.read("adds").drop("changed_at")


class PairAnswers(MaterializedView):
    """View of (request_id, outcome, mutual_friends) from the stored links. Requests in a batch must be distinct."""

    def _start(self, links_df: DataFrame) -> None:
        self.store.create("links", clean_links(links_df), LINK_KEYS)
        self.store.declare(
            "answers",
            "request_id bigint, outcome string, mutual_friends string",
            ["request_id"],
        )

    def _apply(self, requests_df: DataFrame) -> DataFrame:
        return self.store.upsert(
            "answers", answer_requests(requests_df, self.store.read("links"))
        )

    def result(self) -> DataFrame:
        return self.store.read("answers")
