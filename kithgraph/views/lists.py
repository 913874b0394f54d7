"""Materialized views that ingest complete friend lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.changes import explode_uploads, filter_valid_uploads
from kithgraph.operators.links import (
    LINK_KEYS,
    clean_links,
    explode_adjacency,
    format_friend_lists,
)
from kithgraph.plans.ordered import add_preceding_aggregates
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import prefiltered_left_join, skew_join
from kithgraph.views.base import MaterializedView

_UPLOAD_COLUMNS = ["upload_id", "user_id", "uploaded_at"]
_ENTRY_KEYS = ["upload_id", "friend_id"]


class MergedLists(MaterializedView):
    """(user_id, friend_count, friends): the union of all adjacency lines seen for each user.

    Lists are stored as one row per entry, so appending to a very long list writes only the new entries.
    """

    def _start(self) -> None:
        self.store.declare("links", "user_id bigint, friend_id bigint", LINK_KEYS)

    def _apply(self, adjacency: DataFrame) -> DataFrame:
        stored_links = self.store.read("links").withColumn("known", F.lit(True))
        incoming_links = prefiltered_left_join(
            materialize(clean_links(explode_adjacency(adjacency))),
            stored_links,
            LINK_KEYS,
        )
        return self.store.upsert(
            "links", incoming_links.filter("known IS NULL").select(*LINK_KEYS)
        )

    def result(self) -> DataFrame:
        return format_friend_lists(self.store.read("links"))


class UploadedLists(MaterializedView):
    """(user_id, friend_id, upload_id): current links, where each user's latest upload replaces their list."""

    def _start(self, links: DataFrame) -> None:
        self.store.create(
            "links",
            clean_links(links).selectExpr("*", "CAST(null AS bigint) AS upload_id"),
            LINK_KEYS,
        )
        self.store.declare(
            "owners",
            "user_id bigint, uploaded_at timestamp, upload_id bigint",
            ["user_id"],
        )

    def _apply(self, uploads: DataFrame) -> DataFrame:
        batch_latest = (
            filter_valid_uploads(uploads)
            .groupBy("user_id")
            .agg(F.expr("max(struct(uploaded_at, upload_id)) AS last"))
        )
        stored_latest = self.store.read("owners").selectExpr(
            "user_id", "struct(uploaded_at, upload_id) AS known"
        )
        newer_uploads = (
            prefiltered_left_join(batch_latest, stored_latest, ["user_id"])
            .filter("known IS NULL OR last > known")
            .select("user_id", "last.*")
        )
        accepted_uploads = self.store.upsert("owners", newer_uploads)

        incoming_links = skew_join(
            explode_uploads(uploads),
            accepted_uploads.select("upload_id"),
            ["upload_id"],
            "left_semi",
        )
        replaced_links = skew_join(
            self.result().select(*LINK_KEYS),
            accepted_uploads.select("user_id"),
            ["user_id"],
            "left_semi",
        )
        grouped_links = incoming_links.unionByName(
            replaced_links, allowMissingColumns=True
        ).groupBy(*LINK_KEYS)
        return self.store.upsert(
            "links",
            grouped_links.agg(F.max("upload_id").alias("upload_id")),
            "upload_id IS NULL",
        )

    def result(self) -> DataFrame:
        return self.store.read("links")


class ListDeltas(MaterializedView):
    """(upload_id, friend_id, user_id, change_kind): the diff between each upload and the previous list.

    Each upload stores its predecessor's ID. A late-arriving upload is inserted into its user's history,
    and deltas are recomputed only for that upload and its successor.
    """

    def _start(self, links: DataFrame) -> None:
        self.store.create("first_lists", clean_links(links), LINK_KEYS)
        uploads_schema = "upload_id bigint, user_id bigint, uploaded_at timestamp, previous_id bigint"
        self.store.declare("uploads", uploads_schema, ["upload_id"])
        self.store.declare("entries", "upload_id bigint, friend_id bigint", _ENTRY_KEYS)
        self.store.declare(
            "deltas",
            "upload_id bigint, friend_id bigint, user_id bigint, change_kind string",
            _ENTRY_KEYS,
        )

    def _rechain(self, uploads: DataFrame) -> DataFrame:
        """Upsert and return the uploads that are new or whose predecessor has changed."""
        incoming_uploads = filter_valid_uploads(uploads).select(*_UPLOAD_COLUMNS)
        stored_uploads = skew_join(
            self.store.read("uploads"),
            incoming_uploads.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )
        history = (
            incoming_uploads.unionByName(
                stored_uploads.selectExpr("*", "true AS known"),
                allowMissingColumns=True,
            )
            .groupBy(*_UPLOAD_COLUMNS)
            .agg(
                F.max("previous_id").alias("previous_id"), F.max("known").alias("known")
            )
        )
        order_columns = ["uploaded_at", "upload_id"]
        with_predecessors = add_preceding_aggregates(
            history,
            ["user_id"],
            order_columns,
            {"before": ("max", "struct(uploaded_at, upload_id)")},
        )
        changed_uploads = with_predecessors.filter(
            "known IS NULL OR NOT previous_id <=> before.upload_id"
        )
        return self.store.upsert(
            "uploads",
            changed_uploads.selectExpr(
                *_UPLOAD_COLUMNS, "before.upload_id AS previous_id"
            ),
        )

    def _apply(self, uploads: DataFrame) -> DataFrame:
        changed_uploads = self._rechain(uploads)
        self.store.upsert("entries", explode_uploads(uploads).select(*_ENTRY_KEYS))
        entries = self.store.read("entries")

        def join_with_weight(entries_df, uploads_df, join_key, weight):
            return skew_join(entries_df, uploads_df, [join_key]).selectExpr(
                *_ENTRY_KEYS, "user_id", f"{weight} AS weight"
            )

        # Include existing deltas with weight 0 so that obsolete ones are deleted.
        net_changes = (
            join_with_weight(entries, changed_uploads, "upload_id", 1)
            .union(
                join_with_weight(
                    entries.toDF("previous_id", "friend_id"),
                    changed_uploads,
                    "previous_id",
                    -1,
                )
            )
            .union(
                join_with_weight(
                    self.store.read("first_lists"),
                    changed_uploads.filter("previous_id IS NULL"),
                    "user_id",
                    -1,
                )
            )
            .union(
                join_with_weight(
                    self.result().select(*_ENTRY_KEYS), changed_uploads, "upload_id", 0
                )
            )
            .groupBy(*_ENTRY_KEYS, "user_id")
            .agg(F.sum("weight").alias("net"), F.expr("any(weight = 0) AS was_stored"))
        )
        change_kind_expr = (
            "CASE WHEN net > 0 THEN 'add' WHEN net < 0 THEN 'remove' END AS change_kind"
        )
        deltas = net_changes.filter("net <> 0 OR was_stored").selectExpr(
            *_ENTRY_KEYS, "user_id", change_kind_expr
        )
        return self.store.upsert("deltas", deltas, deleted="change_kind IS NULL")

    def result(self) -> DataFrame:
        return self.store.read("deltas")
