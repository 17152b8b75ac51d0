"""DuckDB SQL for the geospatial queries. It compares airports by brute force, so it suits small tables only."""

from routeloom.queries.inputs_sql import FLOWN_CTE, km

_PLACES_CTE = """places AS (
    SELECT airport_id, latitude, longitude FROM staged_airports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY latitude, longitude) = 1)"""
_DISTANCE_METRES = f"round({km('a.', 'b.')} * 1000)::BIGINT"

MISPLACED_AIRPORTS = f"""
WITH places AS (SELECT DISTINCT airport_id, country, latitude, longitude FROM staged_airports),
partners AS (
    SELECT source_airport_id AS airport_id, dest_airport_id AS partner FROM staged_routes
    UNION SELECT dest_airport_id, source_airport_id FROM staged_routes)
SELECT a.airport_id, a.country, a.latitude, a.longitude, CASE
        WHEN abs(a.latitude) > 90 OR abs(a.longitude) > 180 THEN 'out_of_range'
        WHEN a.latitude = 0 AND a.longitude = 0 THEN 'zero_position'
        WHEN count(DISTINCT b.airport_id) >= 2 AND min({km("a.", "b.")}) FILTER (b.airport_id IS NOT NULL) > 3000
            THEN 'far_from_partners' END AS reason,
    min({km("a.", "b.")}) FILTER (b.airport_id IS NOT NULL) AS nearest_partner_km
FROM places a
LEFT JOIN partners p ON p.airport_id = a.airport_id AND p.partner <> p.airport_id
LEFT JOIN places b ON b.airport_id = p.partner AND b.country = a.country
GROUP BY 1, 2, 3, 4 HAVING reason IS NOT NULL"""

TWIN_AIRPORTS = f"""
WITH {_PLACES_CTE},
named AS (SELECT * FROM places JOIN (SELECT airport_id, list(name) AS names FROM staged_airports GROUP BY 1)
    USING (airport_id))
SELECT a.airport_id AS airport_a, b.airport_id AS airport_b, {_DISTANCE_METRES} AS distance_m,
    list_has_any(a.names, b.names) AS same_name
FROM named a JOIN named b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
WHERE a.airport_id < b.airport_id AND distance_m <= 1000"""

NEAREST_SERVED_AIRPORT = f"""
WITH {FLOWN_CTE}, {_PLACES_CTE},
served AS (SELECT * FROM places WHERE airport_id IN (SELECT source_airport_id FROM flown))
SELECT airport_id, nearest[2] AS nearest_airport_id, nearest[1] AS distance_m FROM (
    SELECT a.airport_id, (SELECT min([{_DISTANCE_METRES}, b.airport_id]) FROM served b) AS nearest
    FROM places a ANTI JOIN served USING (airport_id))"""

CONSOLIDATE_AIRPORTS = f"""
WITH RECURSIVE twins AS MATERIALIZED (
    SELECT unnest([airport_a, airport_b]) AS one, unnest([airport_b, airport_a]) AS other
    FROM ({TWIN_AIRPORTS}) WHERE same_name),
chains AS (
    SELECT airport_id, airport_id AS reached FROM staged_airports
    UNION SELECT airport_id, other FROM chains JOIN twins ON one = reached),
mapping AS (SELECT airport_id, min(reached) AS master_id FROM chains GROUP BY 1),
masters AS (
    SELECT * RENAME (airport_id AS master_id) FROM staged_airports
    QUALIFY row_number() OVER (
        PARTITION BY airport_id ORDER BY latitude, longitude, name, city, country, iata, icao, altitude) = 1),
repointed AS (
    SELECT s.master_id AS source_id, d.master_id AS dest_id FROM staged_routes
    JOIN mapping s ON s.airport_id = source_airport_id JOIN mapping d ON d.airport_id = dest_airport_id)
SELECT airport_id, masters.*,
    (SELECT count(*) FROM repointed WHERE source_id = masters.master_id) AS outgoing_routes,
    (SELECT count(*) FROM repointed WHERE dest_id = masters.master_id) AS incoming_routes
FROM mapping JOIN masters USING (master_id)"""
