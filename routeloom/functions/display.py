"""Locale-independent text formatting for printed reports."""

from pyspark.sql import Column
from pyspark.sql.functions import format_number, greatest, length, lit, lpad, rpad


def grouped_digits(value: Column, decimals: int = 0, min_width: int = 0) -> Column:
    """Format a number with comma thousands separators and half-even rounding, right-aligned without truncation."""
    text = format_number(value, decimals)
    return (
        lpad(text, greatest(length(text), lit(min_width)), " ") if min_width else text
    )


def fixed_width(text: Column, width: int) -> Column:
    """Truncate or right-pad text to exactly ``width`` code points."""
    return rpad(text, width, " ")
