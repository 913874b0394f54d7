"""Column expressions for splitting delimited text and parsing ids."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields_of(text: Column, separator: str) -> Column:
    """Split on one character without quoting or trimming. Trailing empty fields are dropped."""
    stripped = F.rtrim(text, F.lit(separator))
    return F.when(stripped == "", F.array()).otherwise(
        F.split(stripped, re.escape(separator))
    )


def parse_id(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null for any other input.

    The regex is needed because a cast alone would accept surrounding whitespace.
    """
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_ids(text: Column) -> Column:
    """Parse a comma-separated list of ids. An invalid id makes its element, or the whole array, null."""
    return F.when(
        ~text.rlike("[^0-9,+-]"), fields_of(text, ",").try_cast("array<bigint>")
    )


def has_invalid_id(ids: Column) -> Column:
    """Check whether a `parse_ids` result came from a list containing an invalid id."""
    return ids.isNull() | F.exists(ids, lambda entry: entry.isNull())
