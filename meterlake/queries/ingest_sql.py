"""DuckDB reference queries for the sensor ingestion jobs and their data quality checks."""

from meterlake.queries.shared_sql import LOOKBACK_WINDOWS, SERIES_POINTS

FIXED_WIDTH_BRONZE = f"""{SERIES_POINTS}
SELECT timestamp, date, measurement, entity_id, value, other_cells FROM dated
"""

MERGED_BRONZE = f"""{SERIES_POINTS}
SELECT date, timestamp, entity_id, measurement, device_class_str, value FROM latest_points
UNION ALL
SELECT date, timestamp, entity_id, measurement, device_class_str, value
FROM bronze b ANTI JOIN latest_points p
    ON p.date = b.date AND p.timestamp = b.timestamp
    AND p.entity_id IS NOT DISTINCT FROM b.entity_id
    AND p.measurement IS NOT DISTINCT FROM b.measurement
"""

RESPONSE_STATUSES = f"""{SERIES_POINTS},
sizes AS (
    SELECT response_id, count(*) AS points, count(*) FILTER (len(cells) < len(names)) AS shorter,
        count(*) FILTER (len(cells) > len(names)) AS longer
    FROM points GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN (doc ->> 'error') IS NOT NULL THEN 'error' WHEN points IS NULL THEN 'empty'
        WHEN time_column IS NULL THEN 'no_time' ELSE 'ok' END AS status,
        (status NOT IN ('unreadable', 'error'))::BIGINT AS counts
    FROM documents LEFT JOIN sizes USING (response_id) LEFT JOIN time_columns USING (response_id)
)
SELECT response_id, status, CASE WHEN status = 'ok' THEN time_column END AS time_column,
    counts * coalesce(json_array_length(doc, '$.series'), 0)::BIGINT AS series_count,
    counts * coalesce(points, 0) AS point_count, counts * coalesce(shorter, 0) AS short_rows,
    counts * coalesce(longer, 0) AS long_rows
FROM judged
"""

LONG_CELLS = f"""{SERIES_POINTS}
SELECT response_id, series_index::INT AS series_index, row_index::INT AS row_index, column_name,
    cell_text
FROM cells WHERE cell_text IS NOT NULL
"""

COLUMN_CATALOG = f"""{SERIES_POINTS}
SELECT column_name, (row_number() OVER (ORDER BY column_name))::INT AS ordinal,
    count(*) AS point_count, count(DISTINCT response_id) AS response_count,
    min(fetched_at) AS first_seen, count(cell_text) AS filled_count,
    count(*) FILTER (json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count
FROM cells GROUP BY column_name
"""

UNTIMED_POINTS = f"""{SERIES_POINTS}
SELECT response_id, series_index::INT AS series_index, row_index::INT AS row_index,
    CASE WHEN time_column IS NULL THEN 'no_time_column' WHEN time_text IS NULL THEN 'missing'
        ELSE 'unparsable' END AS reason,
    time_text
FROM timed WHERE timestamp IS NULL
"""

SCHEMA_DRIFT = f"""{SERIES_POINTS},
column_sets AS (
    SELECT site, name AS measurement, fetched_at, response_id,
        list_distinct(flatten(list(names))) AS now
    FROM series WHERE name IS NOT NULL AND len(value_rows) > 0 GROUP BY ALL
),
compared AS (
    SELECT *, lag(now) OVER fetches AS before, lag(response_id) OVER fetches AS previous_response_id
    FROM column_sets
    WINDOW fetches AS (PARTITION BY site, measurement ORDER BY fetched_at, response_id)
)
SELECT response_id, measurement, column_name, site, previous_response_id,
    CASE WHEN column_name IN now THEN 'added' ELSE 'removed' END AS change
FROM (SELECT *, unnest(list_distinct(now || before)) AS column_name FROM compared)
WHERE (column_name IN now) <> (column_name IN before)
"""

COVERAGE_GAPS = f"""{SERIES_POINTS},
fetches AS (
    SELECT site, fetched_at,
        coalesce(json_type(doc) = 'OBJECT' AND (doc ->> 'error') IS NULL, false) AS good
    FROM documents
),
neighbours AS (
    SELECT site, fetched_at AS earlier,
        lead(fetched_at) OVER (PARTITION BY site ORDER BY fetched_at) AS later
    FROM fetches WHERE good
)
SELECT site, earlier AS gap_start, later - INTERVAL 5 HOURS AS gap_end, (
    SELECT count(*) FROM fetches f
    WHERE f.site = n.site AND NOT good AND fetched_at > earlier AND fetched_at < later
) AS failed_responses
FROM neighbours n WHERE later > earlier + INTERVAL 5 HOURS
"""

CORRECTED_READINGS = f"""{SERIES_POINTS}
SELECT date, timestamp, entity_id, measurement, count(*) AS point_count,
    first(value ORDER BY fetched_at, response_id, series_index, row_index) AS first_value,
    last(value ORDER BY fetched_at, response_id, series_index, row_index) AS last_value,
    max(fetched_at) AS last_fetched_at
FROM dated GROUP BY ALL HAVING first_value IS DISTINCT FROM last_value
"""

POINTS_IN_WINDOWS = f"""{SERIES_POINTS}, {LOOKBACK_WINDOWS}
SELECT timestamp, entity_id, measurement, value, date, run_id
FROM latest_points JOIN windows ON timestamp > window_start AND timestamp <= window_end
QUALIFY row_number() OVER (
    PARTITION BY timestamp, entity_id, measurement ORDER BY window_end DESC, run_id DESC
) = 1
"""
