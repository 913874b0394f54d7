"""Skew-aware window functions and ordered aggregations for groups of any size.

Regular groups use a single window or aggregation. Groups with hot keys are range-partitioned into
slices that are processed in parallel, and only one partial result per slice is merged afterwards.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.plans.scratch import prepare_for_sampling, materialize
from kithgraph.plans.skew import HotKeys
from kithgraph.settings import SHUFFLE_PARTITIONS

# SQL templates that merge the aggregate of preceding slices with the one within a slice; either may be null.
_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}

AggregateSpecs = Mapping[str, tuple[str, str]]


def _assign_range_slices(
    df: DataFrame, num_slices: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and materialize the rows, adding a `_slice` id that increases with the sort order."""
    return materialize(
        df.repartitionByRange(num_slices, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    hot: HotKeys | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular groups and the sliced rows of hot groups (None if there are no hot keys)."""
    if hot is None:
        df = prepare_for_sampling(df)
        hot = HotKeys.find(df, keys)
    if not hot:
        return df, None
    is_hot = hot.contains(df, keys)
    return df.filter(f"NOT {is_hot}"), _assign_range_slices(
        df.filter(is_hot), max(hot.lanes.values()), [*keys, *order_by]
    )


def _add_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_specs: AggregateSpecs,
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: F.expr(f"{func}({sql})").over(preceding_window)
            for name, (func, sql) in agg_specs.items()
        }
    )


def _add_window_aggregates_by_slice(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    agg_specs: AggregateSpecs,
) -> DataFrame:
    slice_aggregates = sliced.groupBy(*keys, "_slice").agg(
        *(
            F.expr(f"{func}({sql}) AS _{name}")
            for name, (func, sql) in agg_specs.items()
        )
    )
    prefix_specs = {
        f"_{name}": (func, f"_{name}") for name, (func, _) in agg_specs.items()
    }
    # Use a struct as the join key to make the join null-safe.
    slice_key = F.struct(*keys, "_slice").alias("_slice_key")
    prefix_aggregates = _add_window_aggregates(
        slice_aggregates, keys, ["_slice"], prefix_specs
    ).select(slice_key, *prefix_specs)
    local_aggregates = _add_window_aggregates(
        sliced, [*keys, "_slice"], order_by, agg_specs
    ).select("*", slice_key)
    # Safe to broadcast: the prefix aggregates have at most one row per hot key plus one per slice boundary.
    joined = local_aggregates.join(F.broadcast(prefix_aggregates), "_slice_key")
    merged_columns = {
        name: F.expr(_COMBINE_SQL[func].format(name, f"_{name}"))
        for name, (func, _) in agg_specs.items()
    }
    return joined.withColumns(merged_columns).drop(
        "_slice", "_slice_key", *prefix_specs
    )


def add_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_specs: AggregateSpecs,
    descending: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Each spec is `name: (function, sql)`, where the function is sum, max or min. Results are null on a
    group's first row. The max of a struct that starts with the sort columns gives the previous row.
    With no keys, the whole table is one group and is always sliced. Pass `hot` to avoid repeating
    hot key detection across operations on the same groups.
    """
    sort_columns = [
        F.desc(column) if descending else F.asc(column) for column in order_by
    ]
    if not keys:
        sliced = _assign_range_slices(
            prepare_for_sampling(df),
            SHUFFLE_PARTITIONS.get(df.sparkSession),
            sort_columns,
        )
        return _add_window_aggregates_by_slice(sliced, keys, sort_columns, agg_specs)
    regular_rows, sliced = _split_hot_groups(df, keys, sort_columns, hot)
    result = _add_window_aggregates(regular_rows, keys, sort_columns, agg_specs)
    return (
        result
        if sliced is None
        else result.unionByName(
            _add_window_aggregates_by_slice(sliced, keys, sort_columns, agg_specs)
        )
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    with_counts = add_preceding_aggregates(
        df, keys, order_by, {output_column: ("sum", "1")}, hot=hot
    )
    return with_counts.withColumn(
        output_column, F.expr(f"coalesce({output_column}, 0) + 1")
    )


def collect_sorted(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str,
    render: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Collect each group's non-null values in ascending order into one row, with their `item_count`.

    The result is an array, or a comma-separated string if `render` formats a sorted array as one.
    Hot groups are sorted and rendered per slice, so the final step only concatenates. A single row still
    holds the whole list, so use this only for outputs that must be lists, never for intermediate data.
    """
    sorted_values = F.sort_array(F.collect_list(value_column))
    agg_exprs = [
        (render(sorted_values) if render else sorted_values).alias(output_column),
        F.count(value_column).alias("item_count"),
    ]
    regular_rows, sliced = _split_hot_groups(
        df.select(*keys, value_column), keys, [F.asc(value_column)]
    )
    result = regular_rows.groupBy(*keys).agg(*agg_exprs)
    if sliced is None:
        return result

    partials_sql = f"sort_array(collect_list(if(item_count > 0, struct(_slice, {output_column}), null))).{output_column}"
    concat_sql = (
        f"array_join({partials_sql}, ',')" if render else f"flatten({partials_sql})"
    )
    hot_result = (
        sliced.groupBy(*keys, "_slice")
        .agg(*agg_exprs)
        .groupBy(*keys)
        .agg(
            F.expr(concat_sql).alias(output_column),
            F.sum("item_count").alias("item_count"),
        )
    )
    return result.unionByName(hot_result)


def get_top_n_per_group(df: DataFrame, key: str, order_by: str, n: int) -> DataFrame:
    """Return the top `n` rows per group by the SQL expression `order_by`, with a 1-based rank in `place`.

    For `n` up to 1000, Spark applies the group limit within each task before the shuffle.
    """
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS place"
    )
    return ranked.filter(f"place <= {n}").selectExpr(
        *df.columns, "bigint(place) AS place"
    )


def get_top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Return the top `n` rows with their rank as the first column. Each task keeps at most `n` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_column), "*")
