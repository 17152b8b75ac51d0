"""DuckDB SQL for the shared query inputs. The public constants are common table expressions (CTEs)."""

from routeloom.schemas import FEED_SCHEMAS

# Strings treated as missing values.
_NULL_TOKENS = r"""('', '\N', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""
_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'


def null_if_missing(expr: str) -> str:
    """Build a SQL expression that replaces missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN {_NULL_TOKENS} THEN {expr} END"


def number(expr: str) -> str:
    """Build a SQL expression that casts a string to a finite double, or null if invalid."""
    pattern = rf"{_WHITESPACE_PATTERN}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WHITESPACE_PATTERN}"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def try_cast_integer(expr: str) -> str:
    """Build a SQL expression that casts a string to an integer (truncating toward zero), or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '{_WHITESPACE_PATTERN}[+-]?[0-9]+{_WHITESPACE_PATTERN}') THEN try_cast({expr} AS BIGINT)
        ELSE try_cast(trunc({number(expr)}) AS BIGINT) END"""


def km(source_prefix: str, dest_prefix: str) -> str:
    """Build a SQL expression for the haversine distance in km between two prefixed ``latitude``/``longitude`` pairs."""
    return f"""(2 * 6371 * asin(sqrt(least(1, greatest(0,
        pow(sin((radians({dest_prefix}latitude) - radians({source_prefix}latitude)) / 2), 2)
        + cos(radians({source_prefix}latitude)) * cos(radians({dest_prefix}latitude))
        * pow(sin((radians({dest_prefix}longitude) - radians({source_prefix}longitude)) / 2), 2))))))"""


def to_utc(expr: str) -> str:
    """Build a SQL expression that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def normalized_select_list(feed: str) -> str:
    """Build a select list of a feed's columns with missing values normalized to null."""
    return ", ".join(
        f"{null_if_missing(name)} AS {name}" for name in FEED_SCHEMAS[feed].names
    )


def endpoint_select_list(alias: str, role: str) -> str:
    """Build a select list of the attributes of a route's source or destination airport."""
    cols = ("city", "country", "iata", "icao", "latitude", "longitude", "altitude")
    return ", ".join(
        [
            f"{alias}.name AS {role}_airport_name",
            *(f"{alias}.{name} AS {role}_{name}" for name in cols),
        ]
    )


def merge(routes_table: str, airports_table: str, join_type: str = "JOIN") -> str:
    """Build a query that joins routes to their source and destination airports."""
    return f"""
    SELECT r.*, {endpoint_select_list("s", "source")}, {endpoint_select_list("d", "dest")}
    FROM {routes_table} r
    {join_type} {airports_table} s ON s.airport_id = r.source_airport_id
    {join_type} {airports_table} d ON d.airport_id = r.dest_airport_id"""


def clean_airports(raw_table: str, extra_cols: str = "") -> str:
    """Build a query that cleans a raw airports table."""
    return f"""
    SELECT * FROM (
        SELECT {extra_cols} {try_cast_integer("airport_id")} AS airport_id, {null_if_missing("name")} AS name, {null_if_missing("city")} AS city,
            {null_if_missing("country")} AS country, {null_if_missing("iata")} AS iata, {null_if_missing("icao")} AS icao,
            {number("latitude")} AS latitude, {number("longitude")} AS longitude, {number("altitude")} AS altitude
        FROM {raw_table})
    WHERE airport_id IS NOT NULL AND name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"""


def clean_routes(raw_table: str, extra_cols: str = "") -> str:
    """Build a query that cleans a raw routes table."""
    return f"""
    SELECT * FROM (
        SELECT {extra_cols} coalesce({null_if_missing("airline")}, 'Unknown') AS airline, {try_cast_integer("airline_id")} AS airline_id,
            {try_cast_integer("source_airport_id")} AS source_airport_id, {try_cast_integer("dest_airport_id")} AS dest_airport_id,
            coalesce({try_cast_integer("stops")}, 0) AS stops, {null_if_missing("equipment")} AS equipment
        FROM {raw_table})
    WHERE source_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL"""


def feed_records_sql(feed: str) -> str:
    """Build a query that extracts named columns from a feed's parseable rows in ``split_lines``."""
    select_list = ", ".join(
        f'fields[{i}] AS "{name}"' for i, name in enumerate(FEED_SCHEMAS[feed].names, 1)
    )
    return f"""
    SELECT line_id, run_date, {select_list} FROM split_lines
    WHERE feed = '{feed}' AND (fault IS NULL OR fault = 'too_few_fields')"""


SPLIT_LINES_CTE = f"""split_lines AS (
    SELECT *, CASE
        WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank'
        WHEN NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN 'bad_quote'
        WHEN len(fields) > width THEN 'too_many_fields'
        WHEN len(fields) < width THEN 'too_few_fields' END AS fault
    FROM (
        SELECT *, CASE feed WHEN 'airports' THEN 14 ELSE 9 END AS width,
            [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
        FROM feed_lines))"""

CLEAN_CTES = f"""clean_airports AS ({clean_airports("raw_airports")}), clean_routes AS ({clean_routes("raw_routes")})"""

MERGED_CTE = f"""merged AS (
    SELECT *, {km("source_", "dest_")} AS distance_km FROM ({merge("staged_routes", "staged_airports")}))"""

FLOWN_CTE = """flown AS (
    SELECT *, least(source_airport_id, dest_airport_id) AS airport_a,
        greatest(source_airport_id, dest_airport_id) AS airport_b
    FROM staged_routes
    WHERE source_airport_id <> dest_airport_id
        AND source_airport_id IN (SELECT airport_id FROM staged_airports)
        AND dest_airport_id IN (SELECT airport_id FROM staged_airports))"""

RECORDS_CTE = f"""records AS (
    SELECT DISTINCT * REPLACE ({to_utc("fetched_at")} AS fetched_at, {to_utc("received_at")} AS received_at),
        {to_utc("fetched_at")}::DATE AS snapshot_date
    FROM route_snapshots)"""

UPDATES_CTE = f"""updates AS (
    SELECT DISTINCT * REPLACE ({to_utc("changed_at")} AS changed_at) FROM airport_updates
    WHERE is_deleted OR (name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL))"""
