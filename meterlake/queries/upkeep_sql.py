"""Expected results of the bronze maintenance queries, as DuckDB SQL."""

from meterlake.queries.shared_sql import (
    LATEST_CHANGES,
    READING_JOIN_CONDITION,
    SENSOR_ROWS,
)

REPLACED_DAYS = (
    f"{SENSOR_ROWS} SELECT date, timestamp, entity_id, measurement, value FROM replaced"
)

DAYS_AFTER_REPAIR = f"""{SENSOR_ROWS},
repair AS (SELECT * EXCLUDE (row_id) FROM refetch WHERE date = '2024-02-29')
SELECT date, count(*) AS row_count, count(DISTINCT entity_id) AS entity_count,
    min(timestamp) AS first_at, max(timestamp) AS last_at
FROM (SELECT * FROM bronze ANTI JOIN repair USING (date) UNION ALL BY NAME SELECT * FROM repair)
GROUP BY ALL
"""

REPLACED_MEASUREMENTS = f"""{SENSOR_ROWS}
SELECT measurement, count(*) AS row_count, count(DISTINCT entity_id) AS entity_count,
    max(timestamp) AS last_at
FROM (
    SELECT * FROM bronze ANTI JOIN refetch USING (measurement)
    UNION ALL BY NAME SELECT * FROM refetch
)
WHERE measurement <> '' GROUP BY ALL
"""

DAYS_AFTER_TWO_RUNS = f"""{SENSOR_ROWS}
SELECT date, run, count(*) AS row_count, true AS whole_for_reader
FROM (
    SELECT date, '3-scheduled' AS run FROM refetch WHERE date IS NOT NULL
    UNION ALL
    SELECT date, '2-cluster' FROM (SELECT DISTINCT * FROM bronze) ANTI JOIN refetch USING (date)
)
GROUP BY date, run
"""

REPLACE_PREVIEW = f"""{SENSOR_ROWS},
incoming AS (
    SELECT date, count(*) AS incoming_rows, count(*) FILTER (is_new) AS new_rows
    FROM (
        SELECT date, date IS NOT NULL AND NOT EXISTS (FROM bronze b WHERE {READING_JOIN_CONDITION}) AS is_new
        FROM refetch a
    )
    GROUP BY ALL
),
kept AS (
    SELECT date, count(*) AS held, count(*) FILTER (is_lost) AS lost
    FROM (SELECT date, NOT EXISTS (FROM refetch b WHERE {READING_JOIN_CONDITION}) AS is_lost FROM bronze a)
    GROUP BY ALL
)
SELECT date,
    CASE WHEN date IS NULL THEN 'drop' WHEN held > 0 THEN 'replace' ELSE 'create' END AS action,
    incoming_rows, coalesce(held, 0) AS stored_rows, coalesce(lost, 0) AS lost_rows, new_rows
FROM incoming LEFT JOIN kept USING (date)
"""

UPSERTED_READINGS = f"""{LATEST_CHANGES}
SELECT date, timestamp, entity_id, measurement, value,
    CASE WHEN EXISTS (FROM bronze b WHERE {READING_JOIN_CONDITION}) THEN 'updated' ELSE 'inserted' END
        AS origin
FROM changes a
UNION ALL
SELECT date, timestamp, entity_id, measurement, value, 'kept'
FROM bronze a ANTI JOIN changes b ON {READING_JOIN_CONDITION}
"""

STORED_COLUMN_TYPES = f"""{SENSOR_ROWS},
filled AS (
    UNPIVOT (SELECT date, is_legacy, COLUMNS(* EXCLUDE (date, is_legacy)) IS NOT NULL FROM mixed)
    ON COLUMNS(* EXCLUDE (date, is_legacy)) INTO NAME column_name VALUE is_filled
),
typed AS (
    SELECT *, CASE WHEN column_name = 'timestamp' THEN 'timestamp'
        WHEN is_legacy AND column_name IN ('value', 'friendly_name') THEN 'double'
        WHEN is_legacy AND column_name IN (
            'state_class_str', 'latitude', 'longitude', 'icon_str', 'forecast_str'
        ) THEN 'absent' ELSE 'string' END AS stored_type
    FROM filled
)
SELECT date, column_name,
    string_agg(DISTINCT stored_type, ',' ORDER BY stored_type) AS stored_types,
    bool_or(stored_type = 'double') AND bool_or(stored_type = 'string') AS conflict,
    count(*) AS row_count, count(*) FILTER (is_filled) AS filled_count
FROM typed GROUP BY ALL
"""

ALL_ROWS_AS_TEXT = f"""{SENSOR_ROWS}
SELECT timestamp, device_class_str, domain, entity_id, friendly_name_str, friendly_name,
    state_class_str, value, measurement, latitude, longitude, date
FROM mixed
"""

# The file count column is omitted because it depends on the size of each partition.
COMPACTED_DAYS = f"""{SENSOR_ROWS},
compacted AS (
    SELECT date, count(*) AS rows_after
    FROM (SELECT DISTINCT * EXCLUDE (is_legacy) FROM mixed) GROUP BY date
)
SELECT date, count(*) AS rows_before, count(*) FILTER (is_legacy) AS legacy_rows, rows_after
FROM mixed JOIN compacted USING (date) GROUP BY ALL
"""
