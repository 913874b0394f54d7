"""Materialized views of user profiles."""

from pyspark.sql import DataFrame

from kithgraph.operators.profiles import get_latest_records
from kithgraph.plans.skew import prefiltered_left_join
from kithgraph.views.base import MaterializedView

_PROFILE_COLUMNS = ["user_id", "user_name", "dob_text"]


class ProfileTable(MaterializedView):
    """Profiles loaded from an export and upserted from saved records. `outcome` is the latest record's effect."""

    def _start(self, profiles: DataFrame) -> None:
        initial_profiles = profiles.selectExpr(
            *_PROFILE_COLUMNS, "CAST(null AS bigint) AS record_id", "'kept' AS outcome"
        )
        self.store.create("profiles", initial_profiles, ["user_id"])

    def _apply(self, records: DataFrame) -> DataFrame:
        stored_profiles = self.store.read("profiles").selectExpr(
            "user_id", "struct(record_id, user_name, dob_text) AS old"
        )
        newer_records = prefiltered_left_join(
            get_latest_records(records), stored_profiles, ["user_id"]
        ).filter("coalesce(record_id > old.record_id, true)")
        outcome_expr = """CASE WHEN old IS NULL THEN 'inserted'
                          WHEN old.user_name <=> user_name AND old.dob_text <=> dob_text THEN 'unchanged'
                          ELSE 'updated' END"""
        return self.store.upsert(
            "profiles",
            newer_records.selectExpr(
                *_PROFILE_COLUMNS, "record_id", f"{outcome_expr} AS outcome"
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read("profiles").select(*_PROFILE_COLUMNS, "outcome")


class LatestProfiles(MaterializedView):
    """Each user's latest record and save_count. Each batch contains updated totals for the affected users."""

    def _start(self) -> None:
        schema = "user_id bigint, record_id bigint, user_name string, dob_text string, save_count bigint"
        self.store.declare("profiles", schema, ["user_id"])

    def _apply(self, totals: DataFrame) -> DataFrame:
        return self.store.upsert("profiles", totals)

    def result(self) -> DataFrame:
        return self.store.read("profiles")
