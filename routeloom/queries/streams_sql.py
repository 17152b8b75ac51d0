"""DuckDB SQL for the output of the streaming jobs after all available data is processed."""

from routeloom.queries.inputs_sql import (
    RECORDS_CTE,
    SPLIT_LINES_CTE,
    clean_routes,
    feed_records_sql,
    km,
    merge,
    to_utc,
)

STREAM_ROUTE_FEED = f"""
WITH {SPLIT_LINES_CTE}, route_fields AS ({feed_records_sql("routes")}) {clean_routes("route_fields", "line_id, run_date,")}"""

STREAM_MERGE_ROUTES = f"""
WITH {RECORDS_CTE}
SELECT record_id, fetched_at, airline, source_airport_id, dest_airport_id, source_airport_name, source_country,
    dest_airport_name, dest_country, {km("source_", "dest_")} AS distance_km
FROM ({merge("records", "staged_airports")})"""

STREAM_DAILY_AIRLINE_COUNTS = f"""
WITH {RECORDS_CTE}
SELECT snapshot_date, airline, count(*) AS route_count, count(*) FILTER (stops = 0) AS direct_routes
FROM records GROUP BY ALL"""

STREAM_BUSIEST_AIRPORTS = f"""
WITH {RECORDS_CTE}
SELECT snapshot_date,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY count(*) DESC, source_airport_name) AS rank,
    source_airport_name, count(*) AS route_count
FROM ({merge("records", "staged_airports")}) GROUP BY snapshot_date, source_airport_name QUALIFY rank <= 15"""

STREAM_ROUTE_REGISTRY = f"""
WITH {RECORDS_CTE}
SELECT airline, source_airport_id, dest_airport_id, airline_id, stops, equipment,
    min(fetched_at) OVER route AS first_seen, fetched_at AS last_seen
FROM records WINDOW route AS (PARTITION BY airline, source_airport_id, dest_airport_id)
QUALIFY row_number() OVER (route ORDER BY fetched_at DESC, record_id DESC) = 1"""

STREAM_LATE_ARRIVALS = f"""
SELECT date_trunc('hour', {to_utc("received_at")}) AS hour_start, count(*) AS deliveries,
    count(DISTINCT record_id) AS records, count(DISTINCT record_id) FILTER (delay > 3600) AS late_records,
    floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 AS delay FROM route_snapshots)
GROUP BY hour_start"""
