"""Base class for materialized views."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from kithgraph.plans.scratch import scratch_scope
from kithgraph.plans.skew import prefiltered_left_join
from kithgraph.sources.store import Store


class MaterializedView(ABC):
    """An incrementally maintained result stored at `path`. Call `start` once, then `apply` for each batch.

    Each call commits atomically, so an interrupted call is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, **parameters: str | int):
        """Open the view. Raise if `path` was created for a different view or with different parameters."""
        self.store = Store(spark, path, {"view": type(self).__name__, **parameters})

    def start(self, *input_dfs: DataFrame) -> Self:
        """Write the view's initial state, unless a previous run already initialized it."""
        if not self.store.version:
            with scratch_scope(self.store.spark), self.store.transaction():
                self._start(*input_dfs)
        return self

    def apply(self, batch_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Apply a batch and return the stored rows that it changed."""
        with scratch_scope(self.store.spark), self.store.transaction(batch_id):
            return self._apply(batch_df)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the latest committed state of the view."""

    @abstractmethod
    def _start(self, *input_dfs: DataFrame) -> None: ...

    @abstractmethod
    def _apply(self, batch_df: DataFrame) -> DataFrame: ...

    def _add_to(
        self, table: str, key_columns: Sequence[str], deltas_df: DataFrame
    ) -> DataFrame:
        """Add deltas, one row per key, to a table of running totals."""
        value_columns = [
            column for column in deltas_df.columns if column not in key_columns
        ]
        existing_df = self.store.read(table).withColumnsRenamed(
            {column: f"old_{column}" for column in value_columns}
        )
        total_exprs = (
            f"coalesce(old_{column}, 0) + {column} AS {column}"
            for column in value_columns
        )
        return self.store.upsert(
            table,
            prefiltered_left_join(deltas_df, existing_df, key_columns).selectExpr(
                *key_columns, *total_exprs
            ),
        )
