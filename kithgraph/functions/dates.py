"""Birth date parsing and age calculations."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# M/d/yyyy with optional zero padding; the year must be 0001 or later.
_BIRTH_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_birth_date(text: Column) -> Column:
    """Parse the entire string as an M/d/yyyy date, returning null if it is invalid.

    Casting the reordered string makes the result independent of the session's time zone and parser policy.
    """
    return F.when(
        text.rlike(_BIRTH_DATE_PATTERN),
        F.regexp_replace(text, _BIRTH_DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )


def date_or_today(as_of: date | None) -> Column:
    return F.current_date() if as_of is None else F.expr(f"DATE '{as_of.isoformat()}'")


def _as_yyyymmdd(date_col: Column) -> Column:
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def age_on(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole years, truncated toward zero. Leap-day birthdays fall on 1 March in non-leap years."""
    return ((_as_yyyymmdd(as_of) - _as_yyyymmdd(birth_date)) / 10000).cast("bigint")


def birthday_in_year(birth_date: Column, year: Column) -> Column:
    """Return the birthday in the given year; 29 February maps to 1 March in non-leap years."""
    return F.date_add(
        F.make_date(year, F.month(birth_date), F.lit(1)), F.dayofmonth(birth_date) - 1
    )
