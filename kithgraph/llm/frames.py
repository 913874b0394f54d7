"""DataFrame helpers shared by the corpus operators."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast ID sets up to this size to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Apply a left_semi or left_anti join against materialized `doc_id`s, broadcasting them if the set is small."""
    ids = ids.select("doc_id")
    joined = docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )
    return joined.select(docs["*"])


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Keep the row with the maximum `order_col` for each non-null key, and all rows with a null key.

    The key column is checked for duplicates first, so full rows are not shuffled if there are none.
    """
    non_null_rows = df.filter(F.col(key_col).isNotNull())
    if (
        non_null_rows.select(key_col)
        .groupBy(key_col)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return df
    deduplicated = non_null_rows.groupBy(key_col).agg(
        F.max_by(F.struct("*"), F.struct(order_col)).alias("row")
    )
    return deduplicated.select("row.*").union(df.filter(F.col(key_col).isNull()))
