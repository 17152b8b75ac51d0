"""DuckDB SQL for the airline and market queries."""

from routeloom.queries.inputs_sql import FLOWN_CTE, MERGED_CTE, clean_routes

ROUTES_BY_AIRLINE = f"""
WITH {MERGED_CTE}
SELECT airline, count(*) AS route_count, count(*) FILTER (stops = 0) AS direct_routes,
    len(list_distinct(list(source_airport_id) || list(dest_airport_id))) AS airports,
    avg(distance_km) AS mean_km, median(distance_km) AS median_km
FROM merged GROUP BY airline"""

ROUTES_BY_COUNTRY = f"""
WITH {MERGED_CTE}
SELECT source_country, count(*) AS route_count, count(*) FILTER (dest_country = source_country) AS domestic_routes,
    count(*) FILTER (dest_country <> source_country) AS international_routes,
    count(DISTINCT source_airport_id) AS source_airports, count(DISTINCT airline) AS airlines
FROM merged WHERE source_country IS NOT NULL GROUP BY source_country"""

ROUTES_BY_AIRPORT = f"""
WITH {MERGED_CTE}
SELECT airport_id, min(name) AS name,
    (SELECT count(*) FROM merged WHERE source_airport_id = airport_id) AS outgoing_routes,
    (SELECT count(*) FROM merged WHERE dest_airport_id = airport_id) AS incoming_routes,
    (SELECT count(DISTINCT dest_airport_id) FROM merged WHERE source_airport_id = airport_id) AS destinations
FROM staged_airports GROUP BY airport_id"""

COUNTRY_PAIR_FLOWS = f"""
WITH {MERGED_CTE}
SELECT source_country, dest_country, count(*) AS route_count, count(DISTINCT airline) AS airlines,
    avg(distance_km) AS mean_km, 100 * count(*) / sum(count(*)) OVER (PARTITION BY source_country) AS share_pct
FROM merged WHERE source_country IS NOT NULL AND dest_country IS NOT NULL GROUP BY source_country, dest_country"""

EQUIPMENT_USAGE = f"""
WITH {MERGED_CTE},
typed AS (SELECT *, list_distinct([t FOR t IN string_split(equipment, ' ') IF t <> '']) AS types FROM merged)
SELECT aircraft_type, count(*) AS route_count, count(*) FILTER (len(types) = 1) AS sole_type_routes,
    count(DISTINCT airline) AS airlines, avg(distance_km) AS mean_km, max(distance_km) AS max_km
FROM (SELECT *, unnest(types) AS aircraft_type FROM typed) GROUP BY aircraft_type"""

TOP_AIRLINES_PER_COUNTRY = f"""
WITH {MERGED_CTE}
SELECT source_country, row_number() OVER (PARTITION BY source_country ORDER BY count(*) DESC, airline) AS rank,
    airline, count(*) AS route_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY source_country) AS share_pct
FROM merged WHERE source_country IS NOT NULL GROUP BY source_country, airline QUALIFY rank <= 5"""

AIRPORT_CARRIER_CONCENTRATION = f"""
WITH {FLOWN_CTE},
shares AS (
    SELECT source_airport_id AS airport_id, airline, count(DISTINCT dest_airport_id) AS own,
        own / sum(own) OVER (PARTITION BY source_airport_id) AS share
    FROM flown GROUP BY source_airport_id, airline)
SELECT airport_id, sum(own)::BIGINT AS offers, count(*) AS airlines,
    first(airline ORDER BY own DESC, airline) AS top_airline, max(share) AS top_share,
    sum(share * share) AS concentration
FROM shares GROUP BY airport_id"""

MARKET_COMPETITION = f"""
WITH {FLOWN_CTE}
SELECT airport_a, airport_b, count(*) AS route_count, count(DISTINCT airline) AS airlines,
    CASE airlines WHEN 1 THEN min(airline) END AS sole_airline,
    count(DISTINCT source_airport_id) = 2 AS both_ways, bool_or(stops = 0) AS has_direct
FROM flown GROUP BY airport_a, airport_b"""

AIRLINE_OVERLAP = f"""
WITH {FLOWN_CTE},
presence AS (
    SELECT *, count(*) OVER (PARTITION BY airline) AS markets
    FROM (SELECT DISTINCT airline, airport_a, airport_b FROM flown))
SELECT a.airline AS airline_a, b.airline AS airline_b, a.markets AS markets_a, b.markets AS markets_b,
    count(*) AS shared_markets, count(*) / (a.markets + b.markets - count(*)) AS overlap
FROM presence a JOIN presence b USING (airport_a, airport_b)
WHERE a.airline < b.airline GROUP BY 1, 2, 3, 4"""

ONE_WAY_ROUTES = f"""
WITH {FLOWN_CTE},
returns AS (SELECT airline, dest_airport_id AS source_airport_id, source_airport_id AS dest_airport_id FROM flown)
SELECT airline, source_airport_id, dest_airport_id, count(*) AS route_count,
    (SELECT count(DISTINCT r.airline) FROM returns r
        WHERE r.source_airport_id = f.source_airport_id AND r.dest_airport_id = f.dest_airport_id) AS return_airlines
FROM flown f ANTI JOIN returns USING (airline, source_airport_id, dest_airport_id)
GROUP BY airline, source_airport_id, dest_airport_id"""

CODESHARE_SHARE = f"""
WITH flagged AS (
    SELECT *, bool_and(shared) OVER (PARTITION BY source_airport_id, dest_airport_id) AS unflown
    FROM ({clean_routes("raw_routes", "coalesce(codeshare = 'Y', false) AS shared,")}))
SELECT airline, count(*) AS route_count, count(*) FILTER (shared) AS codeshare_routes,
    100 * codeshare_routes / route_count AS codeshare_pct, count(*) FILTER (unflown) AS without_operator
FROM flagged GROUP BY airline"""
