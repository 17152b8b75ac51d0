"""DuckDB SQL for the snapshot and change history queries."""

from routeloom.queries.inputs_sql import RECORDS_CTE, UPDATES_CTE, km, merge

_ROUTE_KEY = "airline, source_airport_id, dest_airport_id"
_ATTRIBUTES = "name, city, country, iata, icao, latitude, longitude, altitude"
_DAYS_CTE = """days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM records))"""

SNAPSHOT_DIFF = f"""
WITH {RECORDS_CTE}, {_DAYS_CTE},
listed AS (
    SELECT snapshot_date AS day, {_ROUTE_KEY}, list_sort(list(DISTINCT (airline_id, stops, equipment))) AS variants
    FROM records GROUP BY ALL),
later AS (SELECT * FROM listed JOIN days ON day = snapshot_date WHERE previous_date IS NOT NULL),
earlier AS (SELECT * FROM listed JOIN days ON day = previous_date)
SELECT snapshot_date, previous_date, {_ROUTE_KEY},
    CASE WHEN earlier.day IS NULL THEN 'added' WHEN later.day IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM later FULL JOIN earlier USING (snapshot_date, previous_date, {_ROUTE_KEY})
WHERE later.variants IS DISTINCT FROM earlier.variants"""

ROUTE_LIFETIMES = f"""
WITH {RECORDS_CTE}, {_DAYS_CTE},
offered AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY {_ROUTE_KEY} ORDER BY snapshot_date) AS last_offered
    FROM (SELECT DISTINCT {_ROUTE_KEY}, snapshot_date FROM records) JOIN days USING (snapshot_date)),
runs AS (
    SELECT *, count(*) FILTER (last_offered IS DISTINCT FROM previous_date)
        OVER (PARTITION BY {_ROUTE_KEY} ORDER BY snapshot_date) AS run
    FROM offered)
SELECT {_ROUTE_KEY}, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS snapshot_days,
    max(snapshot_date) = (SELECT max(snapshot_date) FROM days) AS is_open
FROM runs GROUP BY {_ROUTE_KEY}, run"""

AIRPORT_HISTORY = f"""
WITH {UPDATES_CTE},
states AS (
    SELECT *, (is_deleted, {_ATTRIBUTES}) AS state FROM updates
    QUALIFY row_number() OVER (PARTITION BY airport_id, changed_at ORDER BY update_id DESC) = 1),
changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY airport_id ORDER BY changed_at))
SELECT airport_id, {_ATTRIBUTES}, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY airport_id ORDER BY changed_at) AS valid_to
FROM changes QUALIFY NOT is_deleted"""

ROUTES_AS_OF = f"""
WITH {RECORDS_CTE}, {UPDATES_CTE},
periods AS (
    SELECT airport_id, name, latitude, longitude, changed_at AS since,
        coalesce(lead(changed_at) OVER (PARTITION BY airport_id ORDER BY changed_at, update_id), 'infinity') AS until
    FROM updates QUALIFY NOT is_deleted
    UNION ALL
    SELECT airport_id, name, latitude, longitude, '-infinity'::TIMESTAMP,
        (SELECT coalesce(min(changed_at), 'infinity') FROM updates u WHERE u.airport_id = a.airport_id)
    FROM staged_airports a)
SELECT record_id, fetched_at, {_ROUTE_KEY}, s.name AS source_airport_name, d.name AS dest_airport_name,
    {km("s.", "d.")} AS distance_km
FROM records
JOIN periods s ON s.airport_id = source_airport_id AND s.since <= fetched_at AND fetched_at < s.until
JOIN periods d ON d.airport_id = dest_airport_id AND d.since <= fetched_at AND fetched_at < d.until"""

UPSERT_AIRPORTS = f"""
WITH {UPDATES_CTE}
SELECT airport_id, {_ATTRIBUTES}, changed_at FROM updates
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY changed_at DESC, update_id DESC) = 1 AND NOT is_deleted
UNION ALL SELECT *, NULL FROM staged_airports ANTI JOIN updates USING (airport_id)"""

INCREMENTAL_REFRESH = f"WITH current_airports AS ({UPSERT_AIRPORTS}) {merge('staged_routes', 'current_airports')}"
