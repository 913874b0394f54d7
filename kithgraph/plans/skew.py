"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows.

A plain join is used when the inputs are small or one side is within the session's broadcast
threshold. Otherwise hot keys are detected by sampling and salted: their rows are spread over several
salt buckets, and the other side's rows for those keys are replicated to every bucket. Sampling only
affects partitioning; the result always matches the plain join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kithgraph.plans.scratch import prepare_for_sampling
from kithgraph.plans.sizing import fits_broadcast, has_small_inputs
from kithgraph.settings import (
    HOT_KEY_ROWS,
    LIST_CHUNK_SIZE,
    SHUFFLE_PARTITIONS,
    Setting,
)

# Only the most frequent keys are tracked. Any other key holds under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Salt buckets can hash to the same partition, so they are this many times smaller than the per-task target.
_SALT_GRANULARITY = 4
# Broadcast a table of high-degree users up to this size on disk, as it is far smaller than
# the links that would otherwise be shuffled for the join.
POPULAR_USERS_BROADCAST_BYTES = 4 << 20


def _key_hash_sql(rows: DataFrame, on: Sequence[str]) -> str:
    """Return SQL that hashes the join key, casting integers to bigint so their width does not affect the hash."""
    schema = rows.schema
    key_exprs = (
        f"bigint({c})" if isinstance(schema[c].dataType, IntegralType) else c
        for c in on
    )
    return f"xxhash64({', '.join(key_exprs)})"


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for hot keys, indexed by key hash. Falsy if there are no hot keys."""

    lanes: dict[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.lanes)

    @classmethod
    def find(
        cls, rows: DataFrame, on: Sequence[str], threshold: Setting = HOT_KEY_ROWS
    ) -> "HotKeys":
        """Detect keys whose row count, estimated from a sample, exceeds `threshold`."""
        if has_small_inputs(rows):
            return cls()
        fraction = min(
            1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold.get(rows.sparkSession)
        )
        sample_counts = rows.select(*on).sample(fraction, seed=1).groupBy(*on).count()
        return cls.from_weights(sample_counts, on, f"count / {fraction}D", threshold)

    @classmethod
    def from_weights(
        cls,
        keys: DataFrame,
        on: Sequence[str],
        weight: str,
        threshold: Setting = HOT_KEY_ROWS,
    ) -> "HotKeys":
        """Detect hot keys from one row per key, where the SQL expression `weight` is the key's row count."""
        spark = keys.sparkSession
        max_rows = threshold.get(spark)
        max_buckets = _SALT_GRANULARITY * SHUFFLE_PARTITIONS.get(spark)
        top_keys = (
            keys.selectExpr(f"{_key_hash_sql(keys, on)} AS key", f"{weight} AS weight")
            .filter(f"weight > {max_rows}")
            .orderBy(F.desc("weight"))
            .take(MAX_HOT_KEYS)
        )
        return cls(
            {
                key: min(math.ceil(_SALT_GRANULARITY * count / max_rows), max_buckets)
                for key, count in top_keys
            }
        )

    def contains(self, rows: DataFrame, on: Sequence[str]) -> str:
        """Return a SQL predicate that matches rows with a hot key."""
        return f"{_key_hash_sql(rows, on)} IN ({', '.join(f'{key}L' for key in self.lanes)})"

    def lane_count(self, rows: DataFrame, on: Sequence[str]) -> str:
        """Return SQL for the salt bucket count of a row's key, which is 1 unless the key is hot."""
        if not self:
            return "1"
        entries = ", ".join(f"{key}L, {count}" for key, count in self.lanes.items())
        return f"if({self.contains(rows, on)}, map({entries})[{_key_hash_sql(rows, on)}], 1)"

    def scatter(self, rows: DataFrame, on: Sequence[str], salt_col: str) -> DataFrame:
        """Assign each row to a salt bucket by hashing its content, so task retries are deterministic."""
        return rows.selectExpr(
            "*", f"int(pmod(xxhash64(*), {self.lane_count(rows, on)})) AS {salt_col}"
        )

    def replicate(self, rows: DataFrame, on: Sequence[str], salt_col: str) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return rows.selectExpr(
            "*", f"explode(sequence(0, {self.lane_count(rows, on)} - 1)) AS {salt_col}"
        )


def requires_shuffle(rows: DataFrame, table: DataFrame, allowance: int = 0) -> bool:
    """Return whether joining `rows` with `table` requires a significant shuffle."""
    return not (has_small_inputs(rows) or fits_broadcast(table, allowance))


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    allowance: int = 0,
) -> DataFrame:
    """Join distinct, possibly skewed `rows` with a `table` that has few rows per key.

    `how` is inner, left, left_semi or left_anti. Hot keys are detected from `rows`, or from `keys_like`
    if given, which should be a stored DataFrame whose keys are at least as frequent. A `table` within
    `allowance` bytes is broadcast even if it exceeds the session's threshold.
    """
    if allowance and fits_broadcast(table, allowance):
        return rows.join(F.broadcast(table), list(on), how)
    hot_keys = HotKeys()
    if requires_shuffle(rows, table):
        if keys_like is None:
            keys_like = rows = prepare_for_sampling(rows)
        hot_keys = HotKeys.find(keys_like, on)
    if not hot_keys:
        return rows.join(table, list(on), how)
    salted = hot_keys.scatter(rows, on, "_lane").join(
        hot_keys.replicate(table, on, "_lane"), [*on, "_lane"], how
    )
    return salted.drop("_lane")


def join_endpoints(
    rows: DataFrame,
    users: DataFrame,
    how: str = "inner",
    ends: Sequence[str] = ("user_a", "user_b"),
    allowance: int = 0,
) -> DataFrame:
    """Join `users`, keyed by user_id, to both endpoints of each row, suffixing its columns with `_a` and `_b`."""
    value_cols = [column for column in users.columns if column != "user_id"]
    if requires_shuffle(rows, users, allowance):
        rows = prepare_for_sampling(rows)
    joined = rows
    for endpoint_col, suffix in zip(ends, "ab"):
        endpoint_df = users.selectExpr(
            f"user_id AS {endpoint_col}", *(f"{c} AS {c}_{suffix}" for c in value_cols)
        )
        joined = skew_join(
            joined,
            endpoint_df,
            [endpoint_col],
            how,
            keys_like=rows,
            allowance=allowance,
        )
    return joined


def join_many(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join distinct rows, handling hot keys on either or both sides."""
    if requires_shuffle(rows, table):
        rows = prepare_for_sampling(rows)
    hot_keys = (
        HotKeys.find(table, on)
        if requires_shuffle(rows, table) and requires_shuffle(table, rows)
        else HotKeys()
    )
    if not hot_keys:
        return skew_join(rows, table, on)
    joined = skew_join(
        hot_keys.replicate(rows, on, "_part"),
        hot_keys.scatter(table, on, "_part"),
        [*on, "_part"],
    )
    return joined.drop("_part")


def join_in_tiles(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join whose output is much larger than its input.

    Hot keys are salted on both sides, and each pair of salt buckets is joined as a separate tile.
    Both sides are always repartitioned, as input size is a poor predictor of the join's cost.
    """
    left_hot_keys, right_hot_keys = (
        HotKeys.find(df, on, LIST_CHUNK_SIZE) for df in (left, right)
    )
    join_keys = list(on)
    if left_hot_keys:
        left, right = left_hot_keys.scatter(left, on, "_row"), left_hot_keys.replicate(
            right, on, "_row"
        )
        join_keys.append("_row")
    if right_hot_keys:
        left, right = right_hot_keys.replicate(
            left, on, "_column"
        ), right_hot_keys.scatter(right, on, "_column")
        join_keys.append("_column")
    num_partitions = SHUFFLE_PARTITIONS.get(left.sparkSession)
    left, right = (df.repartition(num_partitions, *join_keys) for df in (left, right))
    return left.join(right.hint("merge"), join_keys).drop("_row", "_column")


def explode_range(rows: DataFrame, end_expr: str, output_col: str) -> DataFrame:
    """Repeat each row for every integer from 1 to the SQL expression `end_expr`, splitting long ranges across tasks."""
    step = HOT_KEY_ROWS.get(rows.sparkSession)
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1L, {end_expr}, {step})) AS _start"
    )
    if not has_small_inputs(rows):
        chunks = chunks.repartition(*chunks.columns)
    return chunks.selectExpr(
        *rows.columns,
        f"explode(sequence(_start, least(_start + {step - 1}, {end_expr}))) AS {output_col}",
    )


def prefiltered_left_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join `rows` to a much larger `table` on a key that is unique on both sides.

    A left join cannot broadcast its left side. Prefiltering `table` with a semi join can broadcast
    the keys of `rows`, so the full table is only scanned, not shuffled.
    """
    if fits_broadcast(rows):
        table = table.join(rows.select(*on), list(on), "left_semi")
    return rows.join(table, list(on), "left")
