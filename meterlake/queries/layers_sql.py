"""DuckDB reference SQL for the silver and gold queries."""

from meterlake.queries.shared_sql import (
    ELECTRICAL,
    LATEST_CHANGES,
    LOOKBACK_WINDOWS,
    READING_JOIN_CONDITION,
    SENSOR_ROWS,
    SERIES_POINTS,
    finite_or_null,
    number,
)

SILVER_COLUMNS = f"""
    timestamp, device_class_str, domain, entity_id, friendly_name_str, friendly_name,
    state_class_str, {number("value")} AS value, measurement, latitude, longitude, date
"""

SILVER_IN_RANGE = f"""{SENSOR_ROWS}
SELECT {SILVER_COLUMNS} FROM mixed
WHERE device_class_str {ELECTRICAL} AND date BETWEEN '2024-02-17' AND '2024-03-10'
"""

SCHEDULED_WEEKS = f"""{SENSOR_ROWS}
SELECT date, device_class_str, date_trunc('week', date)::DATE AS week_start, count(*) AS row_count,
    count(n) AS numeric_count
FROM electrical WHERE week_start IN ('2024-02-12', '2024-02-26', '2024-03-04') GROUP BY ALL
"""

GOLD_PER_ENTITY = f"""{SENSOR_ROWS}
SELECT date, device_class_str, entity_id, measurement, count(*) AS row_count,
    count(n) AS numeric_count, min(n) AS min_value, max(n) AS max_value, avg(n) AS mean_value
FROM electrical GROUP BY ALL
"""

GOLD_FROM_RESPONSES = f"""{SERIES_POINTS}
SELECT date, device_class_str, measurement, count(*) AS row_count,
    count(DISTINCT entity_id) AS entity_count, min(n) AS min_value, max(n) AS max_value,
    avg(n) AS mean_value
FROM (SELECT *, {finite_or_null(number("value"))} AS n FROM latest_points)
WHERE device_class_str {ELECTRICAL} GROUP BY ALL
"""

GOLD_AFTER_REPLACE = f"""{SENSOR_ROWS}
SELECT date, device_class_str, measurement, count(*) AS row_count,
    avg({finite_or_null(number("value"))}) AS mean_value,
    date IN (SELECT date FROM refetch WHERE date IS NOT NULL) AS refreshed
FROM replaced WHERE device_class_str {ELECTRICAL} GROUP BY date, device_class_str, measurement
"""

GOLD_AFTER_UPSERT = f"""{LATEST_CHANGES},
both_sides AS (
    SELECT {SILVER_COLUMNS}, 1 AS side FROM changes
    UNION ALL
    SELECT {SILVER_COLUMNS}, 1 FROM bronze a ANTI JOIN changes b ON {READING_JOIN_CONDITION}
    UNION ALL
    SELECT {SILVER_COLUMNS}, -1 FROM bronze
),
silver AS (SELECT * FROM both_sides WHERE device_class_str {ELECTRICAL}),
balances AS (SELECT * REPLACE (sum(side) AS side) FROM silver GROUP BY ALL)
SELECT date, device_class_str, measurement, count(*) AS row_count,
    avg({finite_or_null("value")}) AS mean_value,
    date IN (SELECT date FROM balances WHERE side <> 0) AS rebuilt
FROM silver WHERE side = 1 GROUP BY date, device_class_str, measurement
"""

ROW_RECONCILIATION = f"""{SENSOR_ROWS},
fates AS (
    SELECT date, is_legacy, CASE WHEN device_class_str {ELECTRICAL} THEN 'silver'
        WHEN lower(trim(device_class_str, ' ')) {ELECTRICAL} THEN 'near'
        WHEN coalesce(trim(device_class_str, ' '), '') = '' THEN 'none' ELSE 'other' END AS fate
    FROM mixed
)
SELECT date, count(*) AS bronze_rows, count(*) FILTER (fate = 'silver') AS silver_rows,
    count(*) FILTER (fate = 'silver' AND is_legacy) AS silver_legacy_rows,
    count(*) FILTER (fate = 'near') AS near_miss_rows,
    count(*) FILTER (fate = 'none') AS no_class_rows,
    count(*) FILTER (fate = 'other') AS other_class_rows
FROM fates GROUP BY ALL
"""

LOOKBACK_WINDOW_SUMMARY = f"""{SENSOR_ROWS}, {LOOKBACK_WINDOWS}
SELECT run_id, valid, window_start, CASE WHEN valid THEN count(timestamp) END AS row_count,
    CASE WHEN valid THEN count(DISTINCT measurement) END AS measurement_count,
    CASE WHEN valid THEN count(DISTINCT date) END AS day_count
FROM windows LEFT JOIN bronze ON timestamp > window_start AND timestamp <= window_end
GROUP BY run_id, valid, window_start
"""

DATE_RANGE_SUMMARY = rf"""{SENSOR_ROWS},
kinds AS (
    SELECT run_id, date_trunc('week', timezone('UTC', requested_at))::DATE AS monday,
        trim(start_date, ' ') AS a, trim(end_date, ' ') AS b,
        CASE WHEN coalesce(a, '') = '' OR coalesce(b, '') = '' THEN 'default'
            WHEN regexp_full_match(a || '/' || b, '(\d\d\d\d-\d\d-\d\d/?)+')
                AND year(try_cast(a AS DATE)) > 0 AND year(try_cast(b AS DATE)) > 0 THEN 'given'
            ELSE 'invalid' END AS range_kind
    FROM run_requests WHERE job = 'silver'
),
ranges AS (
    SELECT run_id, range_kind,
        CASE range_kind WHEN 'default' THEN monday - 7 WHEN 'given' THEN a::DATE END AS range_start,
        CASE range_kind WHEN 'default' THEN monday - 1 WHEN 'given' THEN b::DATE END AS range_end
    FROM kinds
)
SELECT ranges.*, CASE WHEN range_kind <> 'invalid' THEN count(date) END AS row_count,
    CASE WHEN range_kind <> 'invalid' THEN count(DISTINCT date) END AS day_count,
    row_count > 0 AS writes
FROM ranges LEFT JOIN electrical ON date BETWEEN range_start AND range_end
GROUP BY run_id, range_kind, range_start, range_end
"""

INVALID_VALUES = f"""{SENSOR_ROWS}
SELECT device_class_str, value,
    CASE WHEN value IS NULL THEN 'missing' WHEN trim(value, ' ') = '' THEN 'blank'
        WHEN {number("value")} IS NULL THEN 'not_a_number' ELSE 'non_finite' END AS reason,
    count(*) AS row_count, count(DISTINCT entity_id) AS entity_count, min(timestamp) AS first_at,
    max(timestamp) AS last_at
FROM electrical WHERE n IS NULL GROUP BY ALL
"""

DUPLICATE_READINGS = f"""{SENSOR_ROWS},
versions AS (
    SELECT date, timestamp, entity_id, measurement, value, count(*) AS n FROM bronze GROUP BY ALL
),
readings AS (
    SELECT date, sum(n) AS copies, count(*) AS versions
    FROM versions GROUP BY date, timestamp, entity_id, measurement
)
SELECT date, sum(copies)::BIGINT AS row_count, count(*) AS reading_count,
    count(*) FILTER (copies > 1) AS repeated_readings,
    count(*) FILTER (versions > 1) AS conflicting_readings
FROM readings GROUP BY date
"""

SILVER_DAY_STATUSES = f"""{SENSOR_ROWS},
both_sides AS (
    SELECT {SILVER_COLUMNS}, 1 AS expected, 0 AS held FROM replaced
    UNION ALL
    SELECT {SILVER_COLUMNS}, 0, 1 FROM bronze WHERE date BETWEEN '2024-02-17' AND '2024-03-10'
),
copies AS (
    SELECT * REPLACE (sum(expected) AS expected, sum(held) AS held) FROM both_sides
    WHERE device_class_str {ELECTRICAL} GROUP BY ALL
)
SELECT date, CASE WHEN sum(held) = 0 THEN 'missing' WHEN sum(expected) = 0 THEN 'orphaned'
        WHEN bool_and(expected = held) THEN 'current' ELSE 'stale' END AS status,
    sum(expected)::BIGINT AS expected_rows, sum(held)::BIGINT AS stored_rows
FROM copies GROUP BY date
"""

ERASED_ROWS = f"""{SENSOR_ROWS},
silver AS (SELECT date, entity_id, device_class_str, measurement FROM mixed WHERE device_class_str {ELECTRICAL})
SELECT layer, date, count(*) AS rows_before,
    count(*) FILTER (split_part(entity_id, '_', 1) = 'h00002') AS rows_erased,
    rows_before - rows_erased AS rows_after
FROM (
    SELECT 'bronze' AS layer, date, entity_id FROM mixed
    UNION ALL SELECT 'silver', date, entity_id FROM silver
    UNION ALL SELECT 'gold', date, entity_id FROM (SELECT DISTINCT * FROM silver)
)
GROUP BY layer, date
"""
