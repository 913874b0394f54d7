"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it. Spark cannot
    inline generator output, so work such as splitting a line or parsing a date runs only once.
    """
    return F.explode(F.array(expr))
