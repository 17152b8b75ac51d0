"""DuckDB SQL for the feed queries."""

from routeloom.queries.inputs_sql import (
    SPLIT_LINES_CTE,
    feed_records_sql,
    normalized_select_list,
    null_if_missing,
)
from routeloom.schemas import FEED_SCHEMAS

AUDIT_FEEDS = """
WITH files AS (SELECT DISTINCT run_date, unnest(['airports', 'routes']) AS feed FROM feed_lines)
SELECT run_date, feed, count(line) AS line_count,
    coalesce(sum(length(line) + 1), 0)::BIGINT AS char_count,
    coalesce(sum(strlen(line) + 1), 0)::BIGINT AS byte_count,
    CASE WHEN line_count = 0 THEN 'missing' WHEN char_count < 1000 THEN 'too_small'
        WHEN line_count < 100 THEN 'too_few_lines' ELSE 'ok' END AS verdict
FROM files LEFT JOIN feed_lines USING (run_date, feed)
GROUP BY run_date, feed"""


def _accepted_records_sql(feed: str) -> str:
    return f"""
WITH {SPLIT_LINES_CTE}
SELECT run_date, {normalized_select_list(feed)} FROM ({feed_records_sql(feed)})
WHERE run_date NOT IN (
    SELECT run_date FROM split_lines WHERE feed = '{feed}' AND fault IN ('bad_quote', 'too_many_fields'))"""


READ_AIRPORT_FEED = _accepted_records_sql("airports")

READ_ROUTE_FEED = _accepted_records_sql("routes")

SCAN_RAW_AIRPORTS = f"SELECT {normalized_select_list('airports')} FROM raw_airports"

SCAN_RAW_ROUTES = f"SELECT {normalized_select_list('routes')} FROM raw_routes"

MALFORMED_FEED_LINES = f"""
WITH {SPLIT_LINES_CTE}
SELECT line_id, run_date, feed, fault,
    CASE WHEN fault NOT IN ('blank', 'bad_quote') THEN len(fields) END AS field_count,
    fault IN ('bad_quote', 'too_many_fields') AS refuses_file
FROM split_lines WHERE fault IS NOT NULL"""

RAW_FEED_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, '{name}' AS column_name, {ordinal}::BIGINT AS ordinal, count(*) AS row_count,
    count(*) - count(cell) AS missing_count, count(DISTINCT cell) AS distinct_count
FROM (SELECT {null_if_missing(name)} AS cell FROM raw_{feed})"""
    for feed, schema in FEED_SCHEMAS.items()
    for ordinal, name in enumerate(schema.names, 1)
)
