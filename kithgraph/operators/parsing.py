"""Parse the `line_text` column into typed rows. Supports batch and streaming DataFrames.

Lines with the wrong number of fields are dropped. A line with an invalid id fails the job, or is
dropped if the caller passes `on_error="drop"`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.evaluation import evaluate_once
from kithgraph.functions.text import fields_of, has_invalid_id, parse_id, parse_ids

# Layout of the text exports: `user<TAB>id,id,...` and ten comma-separated fields per profile.
ADJACENCY_FIELDS = 2
PROFILE_FIELDS = 10
PROFILE_COLUMNS = {"user_id": 0, "user_name": 1, "dob_text": 9}

ON_ERROR_MODES = ("fail", "drop")


def split_fields(lines: DataFrame, column: str, separator: str) -> DataFrame:
    """Split a text column on a separator character into `fields`, dropping trailing empty fields."""
    return lines.withColumn(
        "fields", evaluate_once(fields_of(F.col(column), separator))
    )


def filter_valid_lines(split_lines: DataFrame, field_count: int) -> DataFrame:
    """Keep the lines that have exactly `field_count` fields."""
    return split_lines.filter(F.size("fields") == field_count)


def project_adjacency(split_lines: DataFrame) -> DataFrame:
    """Add user_id and friends as string columns from an adjacency line's fields."""
    return split_lines.withColumns(
        {"user_id": F.get("fields", 0), "friends": F.get("fields", 1)}
    )


def project_profiles(split_lines: DataFrame) -> DataFrame:
    """Add user_id, user_name and dob_text as string columns from a profile line's fields."""
    return split_lines.withColumns(
        {name: F.get("fields", index) for name, index in PROFILE_COLUMNS.items()}
    )


def _mark_bad_ids(
    df: DataFrame, id_columns: Sequence[str], id_list_columns: Sequence[str]
) -> DataFrame:
    is_invalid = F.lit(False)
    for column in id_columns:
        df = df.withColumn(column, parse_id(F.col(column)))
        is_invalid |= F.isnull(column)
    for column in id_list_columns:
        df = df.withColumn(column, evaluate_once(parse_ids(F.col(column))))
        is_invalid |= has_invalid_id(F.col(column))
    return df.withColumn("bad_id", is_invalid)


def cast_ids(
    df: DataFrame,
    id_columns: Sequence[str],
    id_list_columns: Sequence[str] = (),
    on_error: str = "fail",
) -> DataFrame:
    """Cast string id columns to bigint and comma-separated id list columns to array<bigint>."""
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    flagged = _mark_bad_ids(df, id_columns, id_list_columns)
    if on_error == "drop":
        return flagged.filter("NOT bad_id").drop("bad_id")
    # Embed the check in every id column so downstream filters and projections cannot bypass it.
    error_sql = "raise_error('not an integer id in the line starting: ' || left(line_text, 200))"
    validated_columns = {
        column: F.expr(f"if(bad_id, {error_sql}, {column})")
        for column in (*id_columns, *id_list_columns)
    }
    return flagged.withColumns(validated_columns).drop("bad_id")


def parse_adjacency(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Parse valid adjacency lines into user_id and friends, without sorting or deduplicating the lists."""
    valid_lines = filter_valid_lines(
        split_fields(lines, "line_text", "\t"), ADJACENCY_FIELDS
    )
    return cast_ids(
        project_adjacency(valid_lines), ["user_id"], ["friends"], on_error
    ).drop("line_text", "fields")


def parse_profiles(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Parse valid profile lines into user_id, user_name and dob_text."""
    valid_lines = filter_valid_lines(
        split_fields(lines, "line_text", ","), PROFILE_FIELDS
    )
    return cast_ids(project_profiles(valid_lines), ["user_id"], on_error=on_error).drop(
        "line_text", "fields"
    )


def parse_pair_counts(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Parse `a,b<TAB>count` lines into user_a, user_b and mutual_count."""
    projected = filter_valid_lines(
        split_fields(lines, "line_text", "\t"), 2
    ).selectExpr(
        "*",
        "get(split(get(fields, 0), ',', 2), 0) AS user_a",
        "get(split(get(fields, 0), ',', 2), 1) AS user_b",
        "get(fields, 1) AS mutual_count",
    )
    typed = cast_ids(projected, ["user_a", "user_b", "mutual_count"], on_error=on_error)
    return typed.drop("line_text", "fields")


def _add_rejection_reason(
    flagged: DataFrame, columns: Sequence[str], field_count: int
) -> DataFrame:
    reason_sql = f"CASE WHEN size(fields) <> {field_count} THEN 'field_count' WHEN bad_id THEN 'bad_id' END"
    return flagged.selectExpr(*columns, f"{reason_sql} AS reason")


def validate_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Add the `reason` that `parse_adjacency` would reject each line, or null if the line is valid."""
    projected = project_adjacency(split_fields(lines, "line_text", "\t"))
    return _add_rejection_reason(
        _mark_bad_ids(projected, ["user_id"], ["friends"]),
        lines.columns,
        ADJACENCY_FIELDS,
    )


def validate_profile_lines(lines: DataFrame) -> DataFrame:
    """Add the `reason` that `parse_profiles` would reject each line, or null if the line is valid."""
    projected = project_profiles(split_fields(lines, "line_text", ","))
    return _add_rejection_reason(
        _mark_bad_ids(projected, ["user_id"], []), lines.columns, PROFILE_FIELDS
    )
