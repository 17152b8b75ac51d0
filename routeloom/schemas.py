"""Explicit schemas for every table the library reads or publishes. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def _string_schema(column_names: str) -> StructType:
    return StructType([StructField(name, _TEXT) for name in column_names.split()])


def endpoint_column(role: str, column: str) -> str:
    """Return the prefixed name of an airport column for a route's ``source`` or ``dest`` endpoint."""
    return f"{role}_airport_name" if column == "name" else f"{role}_{column}"


# Fields of the two headerless feeds, in file order.
RAW_AIRPORTS = _string_schema(
    "airport_id name city country iata icao latitude longitude altitude timezone dst tz_database type source"
)
RAW_ROUTES = _string_schema(
    "airline airline_id source_airport source_airport_id dest_airport dest_airport_id "
    "codeshare stops equipment"
)
FEED_SCHEMAS = {"airports": RAW_AIRPORTS, "routes": RAW_ROUTES}

AIRPORTS = StructType(
    _struct_fields(
        airport_id=_LONG, name=_TEXT, city=_TEXT, country=_TEXT, iata=_TEXT, icao=_TEXT
    )
    + _struct_fields(latitude=_DOUBLE, longitude=_DOUBLE, altitude=_DOUBLE)
)
ROUTES = StructType(
    _struct_fields(
        airline=_TEXT, airline_id=_LONG, source_airport_id=_LONG, dest_airport_id=_LONG
    )
    + _struct_fields(stops=_LONG, equipment=_TEXT)
)

ENDPOINT_ROLES = ("source", "dest")
ROUTE_ENDPOINT_COLUMNS = ("source_airport_id", "dest_airport_id")
ROUTE_KEY = ("airline", *ROUTE_ENDPOINT_COLUMNS)
ROUTE_ATTRIBUTES = ("airline_id", "stops", "equipment")
AIRPORT_ATTRIBUTES = tuple(AIRPORTS.names[1:])

MERGED_ROUTES = StructType(
    ROUTES.fields
    + [
        StructField(endpoint_column(role, name), AIRPORTS[name].dataType)
        for role in ENDPOINT_ROLES
        for name in AIRPORT_ATTRIBUTES
    ]
)

FEED_LINES = StructType(
    _struct_fields(line_id=_LONG, run_date=DateType(), feed=_TEXT, line=_TEXT)
)
ROUTE_SNAPSHOTS = StructType(
    _struct_fields(record_id=_LONG, fetched_at=_TIME, received_at=_TIME) + ROUTES.fields
)
AIRPORT_UPDATES = StructType(
    _struct_fields(
        update_id=_LONG, changed_at=_TIME, received_at=_TIME, is_deleted=BooleanType()
    )
    + AIRPORTS.fields
)
