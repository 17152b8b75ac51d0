"""Clean raw feed text into typed airports and routes. No step shuffles or deduplicates rows.

No null token parses as a number, so numeric fields are parsed without normalizing nulls first.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, coalesce, col, concat, lit, when

from routeloom.functions.parsing import (
    NULL_TOKENS,
    is_missing,
    null_if_missing,
    parse_integer,
    parse_number,
)
from routeloom.schemas import AIRPORTS, ROUTE_ENDPOINT_COLUMNS, ROUTES

UNKNOWN_AIRLINE = "Unknown"


def normalize_nulls(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Sequence[str] = ()
) -> DataFrame:
    """Replace null tokens with null in the given columns, or in all string columns by default."""
    columns = columns or [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: null_if_missing(col(name), tokens) for name in columns}
    )


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles. Invalid and non-finite values become null."""
    return df.withColumns({name: parse_number(col(name)) for name in columns})


def cast_ids(df: DataFrame, columns: Sequence[str], strict: bool = True) -> DataFrame:
    """Parse string columns as integers. Invalid values fail the job if ``strict``, and otherwise become null."""
    parsed = {name: parse_integer(col(name)) for name in columns}
    if strict:
        # Assert in a filter so the check still runs when a later step prunes the id column or drops the row.
        for name, value in parsed.items():
            message = concat(lit(f"Unreadable {name}: "), col(name))
            df = df.filter(
                assert_true(value.isNotNull() | is_missing(col(name)), message).isNull()
            )
    return df.withColumns(parsed)


def require_airport_identity(airports: DataFrame) -> DataFrame:
    """Drop airports with a null id or name."""
    return require_columns(airports, ["airport_id", "name"])


def require_coordinates(airports: DataFrame) -> DataFrame:
    """Drop airports with a null latitude or longitude. Ranges are not checked."""
    return require_columns(airports, ["latitude", "longitude"])


def project_airports(airports: DataFrame) -> DataFrame:
    """Select the nine airport columns used by the merge."""
    return airports.select(*AIRPORTS.names)


def drop_routes_missing_airport_ids(routes: DataFrame) -> DataFrame:
    """Drop routes with a null source or destination id. Airport codes are not used as a fallback."""
    return require_columns(routes, ROUTE_ENDPOINT_COLUMNS)


def drop_non_numeric_ids(routes: DataFrame) -> DataFrame:
    """Parse both airport ids and drop routes where either is not an integer."""
    return drop_routes_missing_airport_ids(
        cast_ids(routes, ROUTE_ENDPOINT_COLUMNS, strict=False)
    )


def default_stops(routes: DataFrame, default: int = 0) -> DataFrame:
    """Parse ``stops``, replacing missing or invalid values with ``default`` (0 means direct)."""
    return routes.withColumn(
        "stops", coalesce(parse_integer(col("stops")), lit(default))
    )


def default_airline(routes: DataFrame, default: str = UNKNOWN_AIRLINE) -> DataFrame:
    """Fill null airline codes with a placeholder so those routes are still counted."""
    return routes.fillna({"airline": default})


def project_routes(routes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the six route columns used by the merge."""
    return routes.select(*keep, *ROUTES.names)


def clean_airports(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Return typed airports that have an id, a name and coordinates.

    A named airport with an unparseable id fails the job, since all its routes would be silently lost. If
    ``strict`` is false, it is dropped instead.
    """
    return (
        project_airports(raw)
        .transform(normalize_nulls, columns=["name", "city", "country", "iata", "icao"])
        .transform(require_airport_identity)
        .transform(cast_ids, ["airport_id"], strict)
        .transform(require_columns, ["airport_id"])
        .transform(coerce_numeric, ["latitude", "longitude", "altitude"])
        .transform(require_coordinates)
    )


def clean_routes(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return typed routes with integer ids for both endpoints. ``keep`` lists extra columns to pass through."""
    return (
        project_routes(raw, keep)
        .transform(normalize_nulls, columns=["airline", "equipment"])
        .transform(drop_non_numeric_ids)
        .transform(cast_ids, ["airline_id"], strict=False)
        .transform(default_stops)
        .transform(default_airline)
    )


def airport_rejection() -> Column:
    """Return the reason :func:`clean_airports` rejects a raw row, or null if the row is valid."""
    airport_id = col("airport_id")
    has_invalid_coordinates = (
        parse_number(col("latitude")).isNull() | parse_number(col("longitude")).isNull()
    )
    return (
        when(is_missing(airport_id), "missing_id")
        .when(is_missing(col("name")), "missing_name")
        .when(parse_integer(airport_id).isNull(), "bad_id")
        .when(has_invalid_coordinates, "bad_coordinates")
    )


def route_rejection() -> Column:
    """Return the reason :func:`clean_routes` rejects a raw row, or null if the row is valid."""
    source, dest = (col(name) for name in ROUTE_ENDPOINT_COLUMNS)
    has_invalid_id = parse_integer(source).isNull() | parse_integer(dest).isNull()
    return when(is_missing(source) | is_missing(dest), "missing_id").when(
        has_invalid_id, "non_numeric_id"
    )
