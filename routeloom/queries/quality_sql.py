"""DuckDB SQL for the data-quality queries."""

from routeloom.queries.inputs_sql import (
    CLEAN_CTES,
    MERGED_CTE,
    clean_routes,
    try_cast_integer,
    km,
    merge,
    number,
    null_if_missing,
)

REQUIRE_NON_EMPTY = clean_routes("raw_routes")

CLEANING_FUNNEL = f"""
WITH {CLEAN_CTES},
named AS (SELECT * FROM raw_airports WHERE {null_if_missing("airport_id")} IS NOT NULL AND {null_if_missing("name")} IS NOT NULL),
with_ids AS (
    SELECT * FROM raw_routes
    WHERE {null_if_missing("source_airport_id")} IS NOT NULL AND {null_if_missing("dest_airport_id")} IS NOT NULL),
joined AS ({merge("clean_routes", "clean_airports", "LEFT JOIN")}),
complete AS ({merge("clean_routes", "clean_airports")}),
steps(step, rule_name, rows_in, rows_kept) AS (VALUES
    (1, 'airport_identity', (SELECT count(*) FROM raw_airports), (SELECT count(*) FROM named)),
    (2, 'airport_coordinates', (SELECT count(*) FROM named), (SELECT count(*) FROM clean_airports)),
    (3, 'route_ids_present', (SELECT count(*) FROM raw_routes), (SELECT count(*) FROM with_ids)),
    (4, 'route_ids_numeric', (SELECT count(*) FROM with_ids), (SELECT count(*) FROM clean_routes)),
    (5, 'route_endpoints', (SELECT count(*) FROM joined), (SELECT count(*) FROM complete)))
SELECT step::BIGINT AS step, rule_name, rows_in, rows_kept, rows_in - rows_kept AS rows_removed FROM steps"""

QUALITY_METRICS = f"""
WITH {CLEAN_CTES}
SELECT (SELECT count(*) FROM raw_routes) AS input_routes, count(*) AS valid_routes,
    100 * count(*) / (SELECT nullif(count(*), 0) FROM raw_routes) AS retention_pct,
    count(DISTINCT airline) AS airlines, count(DISTINCT source_airport_id) AS source_airports,
    count(DISTINCT source_country) AS source_countries, 100 * avg((stops = 0)::INT) AS direct_pct,
    100 * avg(isfinite({km("source_", "dest_")})::INT) AS distance_pct
FROM ({merge("clean_routes", "clean_airports")})"""

REJECTED_AIRPORTS = f"""
SELECT *, CASE
    WHEN {null_if_missing("airport_id")} IS NULL THEN 'missing_id'
    WHEN {null_if_missing("name")} IS NULL THEN 'missing_name'
    WHEN {try_cast_integer("airport_id")} IS NULL THEN 'bad_id'
    WHEN {number("latitude")} IS NULL OR {number("longitude")} IS NULL THEN 'bad_coordinates' END AS reason
FROM raw_airports WHERE reason IS NOT NULL"""

REJECTED_ROUTES = f"""
WITH {CLEAN_CTES},
parsed AS (SELECT *, {try_cast_integer("source_airport_id")} AS s, {try_cast_integer("dest_airport_id")} AS d FROM raw_routes),
matched AS (
    SELECT *, s IN (SELECT airport_id FROM clean_airports) AS has_s,
        d IN (SELECT airport_id FROM clean_airports) AS has_d
    FROM parsed)
SELECT * EXCLUDE (s, d, has_s, has_d), CASE
    WHEN {null_if_missing("source_airport_id")} IS NULL OR {null_if_missing("dest_airport_id")} IS NULL THEN 'missing_id'
    WHEN s IS NULL OR d IS NULL THEN 'non_numeric_id'
    WHEN NOT has_s AND NOT has_d THEN 'unknown_both'
    WHEN NOT has_s THEN 'unknown_source'
    WHEN NOT has_d THEN 'unknown_dest' END AS reason
FROM matched WHERE reason IS NOT NULL"""

RECOVER_ROUTE_IDS = f"""
WITH {CLEAN_CTES},
owners AS (
    SELECT code, min(airport_id) AS airport_id
    FROM (SELECT airport_id, unnest([iata, icao]) AS code FROM clean_airports)
    GROUP BY code HAVING count(DISTINCT airport_id) = 1),
dropped AS (
    SELECT coalesce({null_if_missing("airline")}, 'Unknown') AS airline, {null_if_missing("source_airport")} AS source_airport,
        {null_if_missing("dest_airport")} AS dest_airport,
        {try_cast_integer("source_airport_id")} AS s, {try_cast_integer("dest_airport_id")} AS d
    FROM raw_routes WHERE s IS NULL OR d IS NULL)
SELECT airline, source_airport, dest_airport, coalesce(s, a.airport_id) AS source_airport_id,
    coalesce(d, b.airport_id) AS dest_airport_id,
    source_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL AS recovered
FROM dropped LEFT JOIN owners a ON a.code = source_airport LEFT JOIN owners b ON b.code = dest_airport"""

ORPHAN_COUNTS = f"""
SELECT count(*) AS joined_rows,
    count(*) FILTER (source_airport_name IS NULL) AS missing_source,
    count(*) FILTER (dest_airport_name IS NULL) AS missing_dest,
    count(*) FILTER (source_airport_name IS NULL AND dest_airport_name IS NULL) AS missing_both,
    missing_source + missing_dest - missing_both AS removed_rows, joined_rows - removed_rows AS complete_rows
FROM ({merge("staged_routes", "staged_airports", "LEFT JOIN")})"""

_UNNEST_ENDPOINT_IDS = (
    "unnest(list_distinct([source_airport_id, dest_airport_id])) AS airport_id"
)

MISSING_AIRPORTS = f"""
SELECT airport_id, count(*) FILTER (source_airport_id = airport_id) AS as_source,
    count(*) FILTER (dest_airport_id = airport_id) AS as_dest, count(*) AS lost_routes,
    count(DISTINCT airline) AS airlines
FROM (SELECT *, {_UNNEST_ENDPOINT_IDS} FROM staged_routes) ANTI JOIN staged_airports USING (airport_id)
GROUP BY airport_id"""

DUPLICATE_AIRPORT_IDS = f"""
WITH {MERGED_CTE},
repeated AS (
    SELECT airport_id, count(*) AS row_count, count(DISTINCT a) AS versions
    FROM staged_airports a GROUP BY airport_id HAVING row_count > 1),
matched AS (
    SELECT airport_id, count(*) AS route_count FROM (
        SELECT {_UNNEST_ENDPOINT_IDS} FROM staged_routes
        WHERE source_airport_id IN (SELECT a.airport_id FROM staged_airports a)
            AND dest_airport_id IN (SELECT a.airport_id FROM staged_airports a))
    GROUP BY airport_id),
served AS (SELECT airport_id, count(*) AS merged_rows FROM (SELECT {_UNNEST_ENDPOINT_IDS} FROM merged) GROUP BY airport_id)
SELECT airport_id, row_count, versions, coalesce(route_count, 0) AS route_count,
    coalesce(merged_rows, 0) AS merged_rows
FROM repeated LEFT JOIN matched USING (airport_id) LEFT JOIN served USING (airport_id)"""
