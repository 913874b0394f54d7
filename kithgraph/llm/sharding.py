"""Size-balanced sharding with a k-d tree, so that each shard covers a compact range of metadata values.

Each tree node owns a range of shards and is split along its widest dimension at the weighted median
(shifted proportionally for an odd shard count) until every leaf is a single shard. All nodes in a level
are split in one distributed pass over the metadata. Text is shuffled only when the shards are written.
Duplicate texts form a single point in the tree and are separated only if a median falls well inside the group.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from kithgraph.plans.ordered import add_row_numbers, add_preceding_aggregates
from kithgraph.plans.scratch import LoopState, materialize, measure
from kithgraph.plans.skew import skew_join

# Fixed per-document overhead, added to the text size.
HEADER_BYTES = 8
# Bounds the size of broadcast tables, which have one or two rows per shard.
MAX_SHARDS = 1_000_000

_GROUP_COLUMNS = ["text_hash", "size"]


def _dimension_spread_sql(axis: str, data_type: DataType) -> str:
    """Return SQL for a dimension's spread: the range for numeric and temporal types, else the distinct count minus 1."""
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        axis = f"timestamp({axis})"
    elif not isinstance(data_type, NumericType):
        return f"double(count(DISTINCT xxhash64({axis})) - 1)"
    finite_sql = f"if(abs(double({axis})) < double('inf'), double({axis}), null)"
    return f"coalesce(max({finite_sql}) - min({finite_sql}), 0D)"


def _split_level(
    points: DataFrame,
    width_exprs: dict[str, str],
    shard_bytes: float,
    max_doc_bytes: int,
) -> DataFrame:
    """Distribute each point's copies between the two children of its node (`span` shards starting at `shard`)."""
    node_widths = points.groupBy("shard").agg(
        F.expr(f"array({', '.join(width_exprs.values())}) AS widths")
    )
    split_axes = node_widths.selectExpr(
        "shard", "array_position(widths, array_max(widths)) - 1 AS widest"
    )
    sort_keys = {
        f"key_{axis}": F.when(F.col("widest") == i, F.col(axis))
        for i, axis in enumerate(width_exprs)
    }
    keyed = points.join(F.broadcast(split_axes), "shard").withColumns(sort_keys)

    # Use corpus-wide byte offsets so that rounding errors do not accumulate across levels.
    with_offsets = add_preceding_aggregates(
        keyed, [], ["shard", *sort_keys, "first"], {"before": ("sum", "size * copies")}
    )
    capacity_sql = f"if(span = 1, 0D, (shard + span div 2) * {shard_bytes}D - coalesce(before, 0)) AS room"
    should_split_sql = f"least(room, size * copies - room) > {max_doc_bytes} / 2"
    lower_count_sql = f"if({should_split_sql}, ceil(room / size - 0.5D), if(room > size * copies / 2, copies, 0L)) AS lower"
    children_sql = "first, lower, shard, span div 2, first + lower, copies - lower, shard + span div 2, span - span div 2"
    stack_sql = f"stack(2, {children_sql}) AS (first, copies, shard, span)"
    return (
        with_offsets.selectExpr("*", capacity_sql, lower_count_sql)
        .selectExpr(*_GROUP_COLUMNS, *width_exprs, stack_sql)
        .filter("copies > 0")
    )


def _build_partition_tree(
    rows: DataFrame,
    axes: Sequence[str],
    shards: int,
    shard_bytes: float,
    max_doc_bytes: int,
) -> DataFrame:
    """Return (text_hash, size, first, copies, shard), assigning `copies` duplicates from position `first` to a shard."""
    spread_exprs = {
        axis: _dimension_spread_sql(axis, rows.schema[axis].dataType) for axis in axes
    }
    points = rows.groupBy(*_GROUP_COLUMNS).agg(
        F.min("place").alias("first"),
        F.count("*").alias("copies"),
        *(F.min(axis).alias(axis) for axis in axes),
    )
    tree = LoopState(points)
    tree.advance(points.selectExpr("*", "0L AS shard", f"{shards}L AS span"))
    corpus_spreads = tree.rows.selectExpr(*spread_exprs.values()).first()
    width_exprs = {
        axis: f"{sql} / {spread or 1}D"
        for (axis, sql), spread in zip(spread_exprs.items(), corpus_spreads)
    }
    for _ in range(math.ceil(math.log2(shards))):
        tree.advance(_split_level(tree.rows, width_exprs, shard_bytes, max_doc_bytes))
    return tree.rows.select(
        *_GROUP_COLUMNS, "first", "copies", F.col("shard").cast("int")
    )


def _assign_shards(rows: DataFrame, leaves: DataFrame, shard_bytes: float) -> DataFrame:
    """Assign each row a shard with a range join on `place`, binning duplicates by shard size to limit fan-out."""
    bin_size_sql = f"({math.ceil(shard_bytes)}L div size + 1)"
    bins_sql = f"explode(sequence(first div {bin_size_sql}, (first + copies - 1) div {bin_size_sql})) AS stretch"
    binned_rows = rows.selectExpr(
        *_GROUP_COLUMNS,
        "doc_id",
        "row_number",
        "place",
        f"place div {bin_size_sql} AS stretch",
    )
    candidates = skew_join(
        binned_rows, leaves.selectExpr("*", bins_sql), [*_GROUP_COLUMNS, "stretch"]
    )
    return candidates.filter("place >= first AND place < first + copies").select(
        "doc_id", "row_number", "place", "shard"
    )


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return every row with `text` dropped and `size`, `text_hash` and zero-based `shard` and `slot` added.

    Specify either the target bytes per shard or the number of shards. The tree splits on `dimensions`
    plus `size`. Widths are normalized over the whole corpus, and ties go to the first dimension.
    Duplicate texts use their minimum value in each dimension. A shard deviates from the mean size by
    at most the size of the largest document, and a split separates duplicates only if keeping them
    together would deviate by more than half of that. Slots are ordered by id.

    Null text counts as zero bytes, and null metadata sorts first. Every row gets its own slot, even with a null
    or duplicate id. The four new columns overwrite existing ones of the same name. Empty input gives empty output.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give a positive value for either target_bytes or shards")
    metadata = docs.withColumns(
        {
            "size": F.expr(f"coalesce(octet_length(text), 0) + {HEADER_BYTES}L"),
            "text_hash": F.xxhash64("text"),
        }
    ).drop("text")
    axes = {f"axis_{i}": name for i, name in enumerate([*dimensions, "size"])}
    records, corpus_stats = measure(
        metadata.select(
            F.struct("*").alias("record"),
            F.monotonically_increasing_id().alias("row_number"),
            *(F.col(name).alias(axis) for axis, name in axes.items()),
            *("doc_id", "size", "text_hash"),
        ),
        bytes="coalesce(sum(size), 0)",
        heaviest="coalesce(max(size), 0)",
    )
    shards = shards or max(1, math.ceil(corpus_stats["bytes"] / target_bytes))
    if shards > MAX_SHARDS:
        raise ValueError(f"{shards} shards are more than the {MAX_SHARDS} supported")
    shard_bytes = corpus_stats["bytes"] / shards

    rows = materialize(
        add_row_numbers(
            records.drop("record"),
            [],
            [*_GROUP_COLUMNS, "doc_id", "row_number"],
            "place",
        )
    )
    leaves = _build_partition_tree(
        rows, list(axes), shards, shard_bytes, corpus_stats["heaviest"]
    )
    slots = add_row_numbers(
        _assign_shards(rows, leaves, shard_bytes),
        ["shard"],
        ["doc_id", "place"],
        "slot",
    )
    planned = records.select("row_number", "record").join(slots, "row_number")
    record = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot") - 1)
    )
    return planned.select(record.alias("record")).select("record.*")


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write the planned documents to a new directory as one Parquet file per shard, sorted by slot."""
    texts = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text"
    )
    records = plan.select(
        F.struct("doc_id", "text_hash").alias("key"), F.struct("*").alias("record")
    )
    joined = records.join(texts.dropDuplicates(["key"]), "key")
    with_text = joined.select(
        F.col("record")
        .withField("text", F.col("text"))
        .dropFields("text_hash")
        .alias("record")
    )
    ordered = (
        with_text.select("record.*")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(path)
