"""Text file I/O for adjacency exports, profile exports and `key<TAB>value` reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators.parsing import (
    parse_adjacency,
    parse_pair_counts,
    parse_profiles,
)
from kithgraph.operators.profiles import get_latest_profiles, parse_birth_dates
from kithgraph.plans.scratch import materialize, share
from kithgraph.sources import files
from kithgraph.sources.tables import FILES_PER_BATCH

# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_PARTITION_ROW_INDEX_SQL = "monotonically_increasing_id() & 8589934591"


def _build_line_sort_key() -> Column:
    """Build a sort key that orders lines by file path (bytewise), then by position within the file."""
    path_sql = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return F.expr(
        f"struct({path_sql} AS path, _metadata.file_block_start AS split, {_PARTITION_ROW_INDEX_SQL} AS row) AS line_order"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a file, or of all files in a folder, as (line_text)."""
    return spark.read.text(path).toDF("line_text")


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream (line_text) rows from the files in a folder as they arrive."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(folder)
        .toDF("line_text")
    )


def _read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.col("value").alias("line_text"), _build_line_sort_key()
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read (line_text, line_pos), numbering lines from 1 across all files in filename order.

    Line numbers come from per-split offsets, so only one summary row per file split is sorted.
    """
    # Materialize because a second scan could split the files differently if the cluster has been resized.
    lines_df = materialize(
        _read_ordered_lines(spark, path).select("line_text", "line_order.*")
    )
    splits_df = lines_df.groupBy("path", "split").agg(
        F.count("*").alias("lines"), F.min("row").alias("first_row")
    )
    offsets_df = splits_df.selectExpr(
        "path",
        "split",
        "sum(lines) OVER (ORDER BY path, split) - lines - first_row AS shift",
    )
    return lines_df.join(share(offsets_df), ["path", "split"]).selectExpr(
        "line_text", "shift + row + 1 AS line_pos"
    )


def read_adjacency(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read each `user<TAB>id,id,...` line as (user_id, friends)."""
    return parse_adjacency(read_lines(spark, path), on_error)


def read_profile_records(
    spark: SparkSession, path: str, on_error: str = "fail"
) -> DataFrame:
    """Read each valid profile line as (line_order, user_id, user_name, dob_text)."""
    return parse_profiles(_read_ordered_lines(spark, path), on_error)


def read_profiles(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read the latest (user_id, user_name, dob_text, dob) for each user, by file and line order."""
    return parse_birth_dates(
        get_latest_profiles(read_profile_records(spark, path, on_error), "line_order")
    )


def validate_profile_ids(spark: SparkSession, path: str) -> None:
    """Eagerly scan the profile lines and raise on a non-integer ID."""
    parse_profiles(read_lines(spark, path)).select("user_id").write.format("noop").mode(
        "append"
    ).save()


def sort_by_text_key(df: DataFrame, then_by: Sequence[str] = ()) -> DataFrame:
    """Sort (key, value) rows bytewise by key (0, 1, 10, 2) using range partitioning."""
    return df.orderBy("key", *then_by)


def write_result(
    df: DataFrame, path: str, single_file: bool = False, then_by: Sequence[str] = ()
) -> None:
    """Write (key, value) rows as text to a new folder, sorted by key across files in filename order.

    Use `single_file` only for small reports, since one task writes all the output. Lines with the same
    key are ordered by the secondary sort columns `then_by` and may span multiple files.
    """
    files.require_absent(df.sparkSession, path)
    if single_file:
        sorted_df = df.repartition(1).sortWithinPartitions("key", *then_by)
    else:
        sorted_df = sort_by_text_key(df, then_by)
    lines_df = sorted_df.selectExpr("concat(key, '\t', coalesce(value, ''))")
    lines_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).text(path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether a folder has the `_SUCCESS` marker, which Spark creates once a write completes."""
    return files.exists(spark, f"{path}/_SUCCESS")


def _require_success_marker(spark: SparkSession, path: str) -> None:
    if not has_success_marker(spark, path):
        raise FileNotFoundError(f"not a finished output: {path}")


def read_pair_counts(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read completed `a,b<TAB>count` output as (user_a, user_b, mutual_count), plus line_pos if `numbered`."""
    _require_success_marker(spark, path)
    counts_df = parse_pair_counts(
        read_numbered_lines(spark, path) if numbered else read_lines(spark, path)
    )
    return counts_df.select(
        "user_a", "user_b", "mutual_count", *(["line_pos"] if numbered else [])
    )


def read_result(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read a completed report as (key, value), split on each line's first tab, plus line_pos if `numbered`."""
    _require_success_marker(spark, path)
    lines_df = read_numbered_lines(spark, path) if numbered else read_lines(spark, path)
    parts = F.split("line_text", "\t", 2)
    return lines_df.select(
        F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"), "*"
    ).drop("line_text")


def restore_text(lines_df: DataFrame, path: str, ordered: bool = True) -> str:
    """Restore text files from an archive table of (source_file, line_no, line_text).

    Output is partitioned by size rather than source_file, so a huge source file does not skew one task.
    If `ordered`, reading the files in filename order yields the lines in their archived order.
    """
    if ordered:
        lines_df = lines_df.orderBy("source_file", "line_no")
    # Readers strip a byte-order mark at the start of a file, so prepend a blank line to preserve it.
    text_col = F.col("line_text")
    lines_df.select(
        F.when(
            text_col.startswith("\ufeff"), F.concat(F.lit("\n"), text_col)
        ).otherwise(text_col)
    ).write.text(path)
    return path
