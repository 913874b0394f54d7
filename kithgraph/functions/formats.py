"""String formatting for report keys and values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_key() -> Column:
    """Format the user_a and user_b columns as `a,b`."""
    return F.concat_ws(",", "user_a", "user_b")


def id_list(ids: Column) -> Column:
    """Format an array as `id,id,...`. An empty array yields an empty string."""
    return F.array_join(ids.cast("array<string>"), ",")


def detail_list(details: Column) -> Column:
    """Format (user_name, dob_text) structs as `name:date,name:date`. Null fields become empty strings."""

    def format_entry(detail):
        name, dob_text = (
            F.coalesce(detail[field], F.lit("")) for field in ("user_name", "dob_text")
        )
        return F.concat_ws(":", name, dob_text)

    return F.array_join(F.transform(details, format_entry), ",")


def wrap_in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))
