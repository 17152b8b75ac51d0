"""Aggregation helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null when ``denominator`` is 0."""
    return try_divide(numerator * 100.0, denominator)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the value with the highest count, breaking ties by the smallest value."""
    return F.min(struct(-col(count_col), value_col))[value_col]
