"""DuckDB SQL for the deterministic, non-iterative graph queries."""

from routeloom.queries.inputs_sql import FLOWN_CTE

HUB_CONNECTIONS = f"""
WITH {FLOWN_CTE},
links AS (SELECT DISTINCT source_airport_id AS s, dest_airport_id AS d FROM flown),
transfers AS (
    SELECT i.d AS airport_id, count(*) AS connections, count(*) FILTER (direct.s IS NULL) AS unlinked
    FROM links i JOIN links o ON o.s = i.d AND o.d <> i.s LEFT JOIN links direct ON direct.s = i.s AND direct.d = o.d
    GROUP BY i.d)
SELECT airport_id, (SELECT count(*) FROM links WHERE d = airport_id) AS inbound,
    (SELECT count(*) FROM links WHERE s = airport_id) AS outbound,
    coalesce(connections, 0) AS connections, coalesce(unlinked, 0) AS unlinked_connections
FROM (SELECT s AS airport_id FROM links UNION SELECT d FROM links) LEFT JOIN transfers USING (airport_id)"""
