"""DuckDB SQL for the refresh queries."""

from routeloom.queries.feeds_sql import AUDIT_FEEDS
from routeloom.queries.inputs_sql import (
    CLEAN_CTES,
    SPLIT_LINES_CTE,
    clean_airports,
    clean_routes,
    feed_records_sql,
    try_cast_integer,
    km,
    merge,
    null_if_missing,
)
from routeloom.queries.reports_sql import REPORT_ITEMS

FULL_REFRESH = f"WITH {CLEAN_CTES} {merge('clean_routes', 'clean_airports')}"

REFRESH = f"WITH merged AS (SELECT *, {km('source_', 'dest_')} AS distance_km FROM ({FULL_REFRESH})) {REPORT_ITEMS}"

RESUME_REFRESH = f"""
WITH {CLEAN_CTES}, served AS ({merge("clean_routes", "clean_airports")})
SELECT 'transform_airports' AS stage, count(*) AS output_rows, 1::BIGINT AS finished_in FROM clean_airports
UNION ALL SELECT 'transform_routes', count(*), 1 FROM clean_routes
UNION ALL SELECT 'merge_and_load', count(*), 2 FROM served
UNION ALL SELECT 'analysis', count(*), 2 FROM served"""

DAILY_REFRESH_RUNS = f"""
WITH {SPLIT_LINES_CTE},
airport_fields AS ({feed_records_sql("airports")}),
route_fields AS ({feed_records_sql("routes")}),
airports AS ({clean_airports("airport_fields", "run_date,")}),
routes AS ({clean_routes("route_fields", "run_date,")}),
unreadable AS (
    SELECT run_date FROM airport_fields
    WHERE {null_if_missing("airport_id")} IS NOT NULL AND {null_if_missing("name")} IS NOT NULL AND {try_cast_integer("airport_id")} IS NULL),
served AS (
    SELECT r.run_date, count(*) AS merged_rows FROM routes r
    JOIN airports s ON s.run_date = r.run_date AND s.airport_id = r.source_airport_id
    JOIN airports d ON d.run_date = r.run_date AND d.airport_id = r.dest_airport_id
    GROUP BY r.run_date),
runs AS (
    SELECT *, CASE
        WHEN NOT downloaded THEN 'download_failed'
        WHEN run_date IN (SELECT run_date FROM split_lines WHERE fault IN ('bad_quote', 'too_many_fields'))
            THEN 'read_failed'
        WHEN run_date IN (SELECT run_date FROM unreadable) OR airport_rows IS NULL OR route_rows IS NULL
            THEN 'transform_failed'
        WHEN merged_rows IS NULL THEN 'merge_failed' ELSE 'ok' END AS status
    FROM (SELECT run_date, bool_and(verdict = 'ok') AS downloaded FROM ({AUDIT_FEEDS}) GROUP BY run_date)
    LEFT JOIN (SELECT run_date, count(*) AS airport_rows FROM airports GROUP BY run_date) USING (run_date)
    LEFT JOIN (SELECT run_date, count(*) AS route_rows FROM routes GROUP BY run_date) USING (run_date)
    LEFT JOIN served USING (run_date))
SELECT run_date, status,
    CASE WHEN status IN ('ok', 'merge_failed') THEN airport_rows END AS clean_airports,
    CASE WHEN status IN ('ok', 'merge_failed') THEN route_rows END AS clean_routes,
    max(run_date) FILTER (status = 'ok') OVER (ORDER BY run_date) AS served_run_date,
    arg_max(merged_rows, run_date) FILTER (status = 'ok') OVER (ORDER BY run_date) AS served_rows
FROM runs"""
