"""Expected results of the streaming queries, as DuckDB SQL over the full input tables."""

from meterlake.queries.layers_sql import SILVER_COLUMNS
from meterlake.queries.shared_sql import READINGS, SENSOR_ROWS, SERIES_POINTS

ALL_POINTS = f"""{SERIES_POINTS}
SELECT response_id, timestamp, date, measurement, entity_id, device_class_str, value FROM dated
"""

ALL_SILVER_ROWS = f"{SENSOR_ROWS} SELECT {SILVER_COLUMNS} FROM electrical"

DISTINCT_READINGS = f"""{SENSOR_ROWS}
SELECT timestamp, entity_id, measurement, value FROM bronze
UNION
SELECT timestamp, entity_id, measurement, value FROM refetch WHERE timestamp IS NOT NULL
"""

HOURLY_STATS = f"""{SENSOR_ROWS}
SELECT entity_id, measurement, date_trunc('hour', timestamp) AS hour_start, count(*) AS row_count,
    min(n) AS min_value, max(n) AS max_value, avg(n) AS mean_value
FROM electrical WHERE entity_id IS NOT NULL AND measurement IS NOT NULL AND n IS NOT NULL
GROUP BY ALL
"""

LATEST_STATE = f"""{SENSOR_ROWS}
SELECT entity_id, timestamp AS last_at, value, measurement,
    count(*) OVER (PARTITION BY entity_id) AS row_count
FROM bronze WHERE entity_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity_id ORDER BY timestamp DESC, value DESC NULLS LAST, measurement DESC NULLS LAST
) = 1
"""

ONLINE_SESSIONS = f"""{SENSOR_ROWS},
instants AS (
    SELECT split_part(entity_id, '_', 1) AS site, timestamp, count(*) AS copies
    FROM bronze WHERE entity_id IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, timestamp - INTERVAL 30 MINUTES
        > lag(timestamp) OVER (PARTITION BY site ORDER BY timestamp) AS opens
    FROM instants
),
sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site ORDER BY timestamp) AS session
    FROM marked
)
SELECT site, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    sum(copies)::BIGINT AS row_count
FROM sessions GROUP BY site, session
"""

APPARENT_POWER = f"""{READINGS}
SELECT v.device, v.timestamp AS voltage_at, c.timestamp AS current_at,
    v.amount * c.amount AS volt_amps
FROM samples v JOIN samples c ON c.device = v.device
    AND c.timestamp BETWEEN v.timestamp - INTERVAL 1 SECOND AND v.timestamp + INTERVAL 1 SECOND
WHERE v.quantity = 'voltage' AND c.quantity = 'current'
"""
