"""DuckDB SQL for the reports on merged routes."""

from routeloom.queries.inputs_sql import MERGED_CTE

_SUMMARY_COLUMNS = (
    "total_routes airlines source_airports dest_airports source_countries direct_routes direct_pct "
    "mean_km median_km min_km max_km"
).split()


def _ranking_sql(key: str, label_width: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, {key}) AS rank, {key}, left({key}, {label_width}) AS label,
        count(*) AS route_count
    FROM merged WHERE {key} IS NOT NULL GROUP BY {key} QUALIFY rank <= 15"""


def _unpivot_sql(metrics_sql: str, columns: list[str]) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""
    SELECT unnest(range(1, {len(columns) + 1})) AS position, unnest({columns}) AS label, unnest([{values}]) AS value
    FROM ({metrics_sql})"""


def _format_count_sql(count_expr: str) -> str:
    return f"format('{{:>5}}', format('{{:,}}', {count_expr}))"


_AIRLINE_RANKING = _ranking_sql("airline", 25)
_COUNTRY_RANKING = _ranking_sql("source_country", 25)
_AIRPORT_RANKING = _ranking_sql("source_airport_name", 30)

_HISTOGRAM = """
    WITH positive AS (SELECT distance_km FROM merged WHERE distance_km > 0),
    span AS (
        SELECT CASE WHEN min(distance_km) = max(distance_km) THEN 0.5 ELSE 0 END AS margin,
            min(distance_km) - margin AS lo, (max(distance_km) + margin - lo) / 50 AS width
        FROM positive HAVING count(*) > 0),
    bins AS (SELECT *, lo + bin * width AS lower_km FROM (SELECT *, unnest(range(50)) AS bin FROM span))
    SELECT bin, lower_km, lower_km + width AS upper_km, count(distance_km) AS route_count
    FROM bins LEFT JOIN positive
        ON distance_km >= lower_km AND distance_km < CASE bin WHEN 49 THEN 1e9 ELSE lo + (bin + 1) * width END
    GROUP BY ALL"""

_MARKERS = "SELECT avg(distance_km) AS mean_km, median(distance_km) AS median_km FROM merged WHERE distance_km > 0"

_SUMMARY = """
    SELECT count(*) AS total_routes, count(DISTINCT airline) AS airlines,
        count(DISTINCT source_airport_id) AS source_airports, count(DISTINCT dest_airport_id) AS dest_airports,
        count(DISTINCT source_country) AS source_countries, count(*) FILTER (stops = 0) AS direct_routes,
        100 * direct_routes / nullif(total_routes, 0) AS direct_pct,
        CASE WHEN sum(distance_km) > 0 THEN avg(distance_km) END AS mean_km,
        CASE WHEN sum(distance_km) > 0 THEN median(distance_km) END AS median_km,
        CASE WHEN sum(distance_km) > 0 THEN min(distance_km) END AS min_km,
        CASE WHEN sum(distance_km) > 0 THEN max(distance_km) END AS max_km
    FROM merged"""

REPORT_ITEMS = f"""
SELECT 'airlines' AS section, rank AS position, label, route_count::DOUBLE AS value FROM ({_AIRLINE_RANKING})
UNION ALL SELECT 'countries', rank, label, route_count FROM ({_COUNTRY_RANKING})
UNION ALL SELECT 'airports', rank, label, route_count FROM ({_AIRPORT_RANKING})
UNION ALL SELECT 'histogram', bin + 1, NULL, route_count FROM ({_HISTOGRAM})
UNION ALL SELECT 'markers', * FROM ({_unpivot_sql(_MARKERS, ["mean_km", "median_km"])})
UNION ALL SELECT 'summary', * FROM ({_unpivot_sql(_SUMMARY, _SUMMARY_COLUMNS)})"""

ROUTE_REPORT = f"WITH {MERGED_CTE} {REPORT_ITEMS}"

TOP_AIRLINES = f"WITH {MERGED_CTE} {_AIRLINE_RANKING}"

TOP_COUNTRIES = f"WITH {MERGED_CTE} {_COUNTRY_RANKING}"

BUSIEST_AIRPORTS = f"WITH {MERGED_CTE} {_AIRPORT_RANKING}"

WITH_RANK = f"SELECT rank, airline, route_count FROM ({TOP_AIRLINES}) WHERE rank <= 5"

WITH_LABEL = f"""
WITH {MERGED_CTE}
SELECT source_airport_name, count(*) AS route_count, left(source_airport_name, 30) AS label FROM merged GROUP BY ALL"""

WITH_DISPLAY_VALUES = f"""
WITH {MERGED_CTE} SELECT airline, {_format_count_sql("count(*)")} AS route_count FROM merged GROUP BY airline"""

HUB_PROFILE = f"""
WITH {MERGED_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, source_airport_name, source_city, source_country) AS rank,
    source_airport_name, source_city, source_country, count(*) AS route_count, avg(distance_km) AS mean_km
FROM merged GROUP BY source_airport_name, source_city, source_country QUALIFY rank <= 10"""

HUB_CONCENTRATION = f"""
WITH {MERGED_CTE}
SELECT *, 100 * hub_routes / nullif(total_routes, 0) AS share_pct FROM (
    SELECT count(*) AS hub_count, coalesce(sum(route_count), 0)::BIGINT AS hub_routes,
        (SELECT count(*) FROM merged) AS total_routes
    FROM ({_AIRPORT_RANKING}))"""

LEADER_MARGIN = f"""
WITH {MERGED_CTE}, ranked AS ({_COUNTRY_RANKING})
SELECT a.source_country AS leader, a.route_count AS leader_routes, b.source_country AS runner_up,
    b.route_count AS runner_up_routes, 100 * (a.route_count - b.route_count) / b.route_count AS lead_pct
FROM ranked a LEFT JOIN ranked b ON b.rank = a.rank + 1 WHERE a.rank = 1"""

PREVIEW_ROUTES = f"""
WITH {MERGED_CTE}
SELECT airline, source_airport_name, source_city, dest_airport_name, dest_city FROM merged ORDER BY ALL LIMIT 3"""

SAMPLE_ROWS = "SELECT name, city, country FROM staged_airports ORDER BY ALL LIMIT 3"

WITH_DISTANCE = f"WITH {MERGED_CTE} SELECT * FROM merged"

ROUTE_DISTANCES = f"""
WITH {MERGED_CTE}
SELECT airline, source_airport_id, dest_airport_id, source_latitude, source_longitude, dest_latitude,
    dest_longitude, distance_km
FROM merged"""

POSITIVE_DISTANCES = f"{ROUTE_DISTANCES} WHERE distance_km > 0"

DISTANCE_STATS = f"""
WITH {MERGED_CTE}
SELECT avg(distance_km) AS mean_km, min(distance_km) AS min_km, max(distance_km) AS max_km
FROM merged HAVING sum(distance_km) > 0"""

DISTANCE_MEDIAN = (
    f"WITH {MERGED_CTE} SELECT median(distance_km) AS median_km FROM merged"
)

DISTANCE_MARKERS = f"WITH {MERGED_CTE} {_MARKERS}"

DISTANCE_HISTOGRAM = f"WITH {MERGED_CTE} SELECT * FROM ({_HISTOGRAM})"

DISTANCE_BAND_SHARE = f"""
WITH {MERGED_CTE}
SELECT band, route_count, 100 * route_count / nullif(routes, 0) AS share_pct FROM (
    SELECT unnest(['under_1500', 'under_3000', '500_to_2000']) AS band, count(*) AS routes,
        unnest([count(*) FILTER (distance_km < 1500), count(*) FILTER (distance_km < 3000),
            count(*) FILTER (distance_km BETWEEN 500 AND 2000)]) AS route_count
    FROM merged)"""

LONGEST_ROUTE = f"""
WITH {MERGED_CTE}
SELECT airline, source_airport_id, dest_airport_id, source_airport_name, source_city, source_country,
    dest_airport_name, dest_city, dest_country, distance_km
FROM merged ORDER BY round(distance_km * 1000) DESC, 1, 2, 3, 4, 5, 6, 7, 8, 9 LIMIT 1"""

DIRECT_ROUTES = "SELECT * FROM staged_routes WHERE stops = 0"

ROW_COUNT = f"WITH {MERGED_CTE} SELECT count(*) AS total_rows FROM merged"

NETWORK_SUMMARY = f"WITH {MERGED_CTE} {_SUMMARY}"

DISTINCT_COUNTS = f"SELECT airlines, source_airports, dest_airports, source_countries FROM ({NETWORK_SUMMARY})"

DIRECT_SHARE = f"SELECT direct_routes, direct_pct FROM ({NETWORK_SUMMARY})"

SUMMARY_DISPLAY = f"""
WITH {MERGED_CTE}
SELECT 'summary' AS section, position, label,
    CASE label WHEN 'direct_pct' THEN printf('%.1f', round_even(value, 1))
        ELSE format('{{:,}}', round_even(value, 0)::BIGINT) END AS shown
FROM ({_unpivot_sql(_SUMMARY, _SUMMARY_COLUMNS)}) WHERE value IS NOT NULL
UNION ALL SELECT 'airlines', rank, rpad(airline, 40, ' '), {_format_count_sql("route_count")}
FROM ({_AIRLINE_RANKING}) WHERE rank <= 5
UNION ALL SELECT 'countries', rank, rpad(source_country, 40, ' '), {_format_count_sql("route_count")}
FROM ({_COUNTRY_RANKING}) WHERE rank <= 5"""
