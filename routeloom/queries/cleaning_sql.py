"""DuckDB SQL for the cleaning queries."""

from routeloom.queries.inputs_sql import (
    clean_airports,
    clean_routes,
    try_cast_integer,
    normalized_select_list,
    number,
)

_AIRPORT_FIELDS = f"SELECT {normalized_select_list('airports')} FROM raw_airports"

NORMALIZE_NULLS = f"SELECT {normalized_select_list('routes')} FROM raw_routes"

REQUIRE_AIRPORT_IDENTITY = f"SELECT * FROM ({_AIRPORT_FIELDS}) WHERE airport_id IS NOT NULL AND name IS NOT NULL"

CAST_IDS = f"SELECT * REPLACE ({try_cast_integer('airport_id')} AS airport_id) FROM ({REQUIRE_AIRPORT_IDENTITY})"

COERCE_NUMERIC = f"""
SELECT * REPLACE (
    {number("latitude")} AS latitude, {number("longitude")} AS longitude, {number("altitude")} AS altitude)
FROM ({_AIRPORT_FIELDS})"""

REQUIRE_COORDINATES = f"SELECT * FROM ({COERCE_NUMERIC}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL"

PROJECT_AIRPORTS = "SELECT airport_id, name, city, country, iata, icao, latitude, longitude, altitude FROM raw_airports"

REQUIRE_ROUTE_IDS = f"""
SELECT * FROM ({NORMALIZE_NULLS}) WHERE source_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL"""

DROP_NON_NUMERIC_IDS = f"""
SELECT * FROM (
    SELECT * REPLACE (
        {try_cast_integer("source_airport_id")} AS source_airport_id, {try_cast_integer("dest_airport_id")} AS dest_airport_id)
    FROM raw_routes)
WHERE source_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL"""

DEFAULT_STOPS = f"SELECT * REPLACE (coalesce({try_cast_integer('stops')}, 0) AS stops) FROM raw_routes"

DEFAULT_AIRLINE = f"SELECT * REPLACE (coalesce(airline, 'Unknown') AS airline) FROM ({NORMALIZE_NULLS})"

PROJECT_ROUTES = "SELECT airline, airline_id, source_airport_id, dest_airport_id, stops, equipment FROM raw_routes"

CLEAN_AIRPORTS = TRANSFORM_AIRPORTS = clean_airports("raw_airports")

CLEAN_ROUTES = TRANSFORM_ROUTES = clean_routes("raw_routes")
