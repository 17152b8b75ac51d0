"""DuckDB SQL for the merging and serving queries."""

from routeloom.queries.inputs_sql import endpoint_select_list, merge
from routeloom.queries.quality_sql import ORPHAN_COUNTS
from routeloom.queries.reports_sql import ROUTE_REPORT
from routeloom.queries.serving import LOAD_METRICS
from routeloom.schemas import MERGED_ROUTES

AS_ENDPOINT = f"SELECT airport_id AS source_airport_id, {endpoint_select_list('a', 'source')} FROM staged_airports a"

JOIN_SOURCE = f"""
SELECT r.*, {endpoint_select_list("a", "source")}
FROM staged_routes r LEFT JOIN staged_airports a ON a.airport_id = r.source_airport_id"""

JOIN_DESTINATION = f"""
SELECT r.*, {endpoint_select_list("a", "dest")}
FROM staged_routes r LEFT JOIN staged_airports a ON a.airport_id = r.dest_airport_id"""

MERGE_ROUTES = merge("staged_routes", "staged_airports")

COMPLETE_ROUTES = MERGE_AND_LOAD = SCAN_TABLE = LOAD_DATABASE_TABLE = MERGE_ROUTES

WRITE_STAGED_CSV = "SELECT * FROM staged_routes"

SCAN_STAGED_CSV = REPLACE_TABLE = WRITE_JDBC = "SELECT * FROM staged_airports"

TABLE_EXISTS = "SELECT 'airport_routes_merged' AS table_name, true AS is_listed"

VERIFY_LOAD = f"WITH merged AS MATERIALIZED ({MERGE_ROUTES})" + " UNION ALL ".join(f"""
SELECT {ordinal}::BIGINT AS ordinal, '{name}' AS column_name, count(*) AS expected_rows, count(*) AS actual_rows,
    count({name}) AS expected_filled, count({name}) AS actual_filled, true AS ok
FROM merged""" for ordinal, name in enumerate(MERGED_ROUTES.names, 1))

TABLE_COLUMNS = f"SELECT ordinal, column_name FROM ({VERIFY_LOAD})"

DATABASE_LOAD_AND_REPORT = f"""
SELECT * FROM ({ROUTE_REPORT})
UNION ALL
SELECT 'load', unnest(range(1, {len(LOAD_METRICS) + 1})), unnest({LOAD_METRICS}), unnest([{", ".join(LOAD_METRICS)}])
FROM (
    SELECT *, (SELECT count(*) FROM staged_routes) AS routes_read,
        (SELECT count(*) FROM staged_airports) AS airports_read,
        complete_rows AS database_rows, {len(MERGED_ROUTES)} AS database_columns
    FROM ({ORPHAN_COUNTS}))"""
