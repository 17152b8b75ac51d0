"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quotes and drops extra fields, which shifts values into the
wrong columns. Feeds with these problems must be rejected, so their lines are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
# If no valid field matches, the token captures the rest of the line. Only this fallback token ends in a comma.
_TOKEN_PATTERN = rf"(?s)({_FIELD_PATTERN}(?=,)|.++),?"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return (line < "!") & line.rlike(r"^[ \t]*+\z")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted field values. An improperly closed quoted field ends the array with a null."""
    tokens = regexp_extract_all(concat(line, lit(",")), lit(_TOKEN_PATTERN), 1)
    return when(line.contains('"'), transform(tokens, _unquote_field)).otherwise(
        split(line, ",")
    )


def has_bad_quote(fields: Column) -> Column:
    """Check whether :func:`split_fields` found an improperly closed quoted field."""
    return element_at(fields, -1).isNull()


def _unquote_field(token: Column) -> Column:
    unquoted = replace(substring(token, 2, length(token) - 2), lit('""'), lit('"'))
    return when(~token.startswith('"'), token).when(~token.endswith(","), unquoted)
