"""Pair each document with its successor without an unpartitioned window."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.hashing import uniform_hash_sql
from kithgraph.llm.frames import sanitized_text
from kithgraph.plans.scratch import measure
from kithgraph.plans.skew import explode_range
from kithgraph.settings import SHUFFLE_PARTITIONS

_SAMPLES_PER_RANGE = 64
# String key that sorts in doc_id order, nulls first.
_ID_SORT_KEY_SQL = f"coalesce(lpad(hex(doc_id ^ {-(2**63)}L), 16, '0'), '-')"


def _partition_by_range(docs: DataFrame, row_count: int) -> DataFrame:
    """Range-partition documents on the unique sort key `place`, so that each range contains its rows' successors.

    Every range starts at an existing document, which is replicated to the previous range (wrapping around)
    and flagged as `guest`. Only a small sample of keys per partition is collected to the driver.
    """
    num_partitions = SHUFFLE_PARTITIONS.get(docs.sparkSession)
    is_sampled_sql = f"{uniform_hash_sql('place')} * {row_count} < {_SAMPLES_PER_RANGE * num_partitions}"
    min_key, sampled_keys = docs.selectExpr(
        "coalesce(min(place), '')", f"collect_list(if({is_sampled_sql}, place, null))"
    ).first()
    range_starts = sorted({min_key, *sampled_keys})[
        :: len(sampled_keys) // num_partitions + 1
    ]

    bounds = F.split(F.lit(" ".join(range_starts)), " ")
    binary_search_steps = F.lit(
        [2**power for power in reversed(range(len(range_starts).bit_length()))]
    )
    range_index = F.aggregate(
        binary_search_steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds, index + step) <= F.col("place"), index + step
        ).otherwise(index),
    )
    replica_flags = F.when(
        F.get(bounds, "own") == F.col("place"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    replicated = docs.withColumn("own", range_index).withColumn(
        "guest", F.explode(replica_flags)
    )
    with_range = replicated.withColumn(
        "range", F.expr(f"pmod(own - int(guest), {len(range_starts)})")
    ).drop("own")
    return with_range.repartitionById(num_partitions, "range")


def _pair_with_next(
    docs: DataFrame, row_count: int, add_columns: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, list[str]]:
    partitioned = _partition_by_range(docs, row_count)
    enriched = add_columns(partitioned)
    columns = [
        "doc_id",
        "text",
        *(name for name in enriched.columns if name not in partitioned.columns),
    ]
    range_window = Window.partitionBy("range").orderBy("guest", "place")
    paired = enriched.withColumns(
        {f"next_{name}": F.lead(name).over(range_window) for name in columns}
    )
    return paired.filter("NOT guest").drop("place", "guest", "range"), columns


def with_successors(
    docs: DataFrame, add_columns: Callable[[DataFrame], DataFrame] = lambda docs: docs
) -> DataFrame:
    """Return doc_id, text and the columns from `add_columns`, plus the next row's values as `next_` columns.

    Rows are ordered by id (nulls first), then by the MD5 of the text, and the last row wraps around to the first.
    Text is shuffled once, before `add_columns` is applied. If ids repeat, identical rows are collapsed for the
    shuffle and distinct rows sharing an id are spread across ranges. Null text is treated as empty and other
    columns are ignored. Empty input gives empty output.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    id_count, max_rows_per_id = (
        docs.groupBy("doc_id")
        .count()
        .selectExpr("count(*)", "coalesce(max(count), 0)")
        .first()
    )
    if max_rows_per_id <= 1:
        return _pair_with_next(
            docs.withColumn("place", F.expr(_ID_SORT_KEY_SQL)), id_count, add_columns
        )[0]

    deduplicated = docs.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    deduplicated, stats = measure(
        deduplicated.withColumn("place", F.expr(f"{_ID_SORT_KEY_SQL} || md5(text)")),
        size="count(*)",
    )
    paired, columns = _pair_with_next(deduplicated, stats["size"], add_columns)
    successor_exprs = (
        f"if(copy < copies, {name}, next_{name}) AS next_{name}" for name in columns
    )
    return explode_range(paired, "copies", "copy").selectExpr(
        *columns, *successor_exprs
    )
