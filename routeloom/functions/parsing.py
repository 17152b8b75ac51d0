"""Parse null markers, numbers and code lists from raw feed text."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_remove, lit, split, when

# The feeds' null marker plus the pandas default NA values. Matched case-sensitively against the whole field.
NULL_TOKENS = (
    "",
    "\\N",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts also accept "7F", "1d" and "Infinity", so text must match one of these before it is cast.
_DECIMAL_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_INTEGER_PATTERN = r"^\s*+[+-]?[0-9]++\s*+\z"


@cache
def _cached_literals(*tokens: str) -> list[Column]:
    """Return the tokens as literal columns, cached because each literal takes several JVM calls to build."""
    return [lit(token) for token in tokens]


def is_missing(text: Column) -> Column:
    """Check whether a field is null or matches a null token. The result is never null."""
    return text.isNull() | text.isin(_cached_literals(*NULL_TOKENS))


def null_if_missing(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return when(~text.isin(_cached_literals(*tokens)), text)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding whitespace, or return null."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a number as a long, truncating toward zero. Returns null if it is invalid or overflows 64 bits.

    Integer strings are cast directly rather than via a double, so ids above 2^53 keep full precision.
    """
    number = text.try_cast("double")
    # The cast rejects every double outside the 64-bit range except 2^63 itself.
    fits_long = text.rlike(_DECIMAL_PATTERN) & (number < float(2**63))
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")).when(
        fits_long, number.try_cast("long")
    )


def aircraft_types(equipment: Column) -> Column:
    """Split a space-separated equipment list into distinct aircraft type codes, with the primary type first."""
    return array_distinct(array_remove(split(equipment, " "), ""))
