"""Load inputs for the built-in jobs from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.links import clean_links
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import (
    get_latest_profiles,
    get_latest_verdicts,
    compute_user_ages,
)
from kithgraph.operators.triangles import OrientedAdjacency
from kithgraph.plans.scratch import materialize, make_scratch_path, share
from kithgraph.sources.tables import read_table, stream_table
from kithgraph.sources.text import restore_text

# Date of the link snapshot, and the default as-of date for ages in the built-in jobs.
SNAPSHOT_DATE = date(2021, 2, 28)


class Inputs:
    """Accessors for the source tables in a data directory and the derived datasets that jobs share."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    def raw_links(self) -> DataFrame:
        return self.table("friend_links")

    def links(self) -> DataFrame:
        """Return cleaned links without materializing them, for jobs that read them once."""
        return clean_links(self.raw_links())

    def stored_links(self) -> DataFrame:
        """Return cleaned, materialized links, for jobs that read them repeatedly."""
        return materialize(clean_links(self.raw_links()))

    def network(self) -> Network:
        return Network(self.raw_links())

    def upward_lists(self) -> OrientedAdjacency:
        return OrientedAdjacency(self.raw_links())

    def profiles(self) -> DataFrame:
        return get_latest_profiles(self.table("profile_records"))

    def ages(self, as_of: date) -> DataFrame:
        return share(compute_user_ages(self.profiles(), as_of))

    def verdicts(self) -> DataFrame:
        return get_latest_verdicts(self.table("account_reviews"))

    def adjacency_text(self) -> str:
        """Restore the archived adjacency export as text files in a new directory and return its path."""
        return restore_text(
            self.table("adjacency_lines"),
            make_scratch_path(self.spark, "adjacency"),
            ordered=False,
        )

    def profile_text(self) -> str:
        """Restore the archived profile export as text files in a new directory and return its path."""
        return restore_text(
            self.table("profile_lines"), make_scratch_path(self.spark, "profiles")
        )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or make_scratch_path(spark, "output")
