"""DuckDB reference SQL for the entity and sensor health queries."""

from meterlake.queries.shared_sql import READINGS, SENSOR_ROWS

_LATEST_ATTRIBUTES = ", ".join(
    f"last({name} ORDER BY timestamp, {name}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("device_class_str", "domain", "measurement", "friendly_name_str")
)

ENTITY_CATALOG = f"""{SENSOR_ROWS}
SELECT entity_id, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS row_count,
    count(DISTINCT date) AS day_count, {_LATEST_ATTRIBUTES}
FROM bronze WHERE entity_id IS NOT NULL GROUP BY entity_id
"""

NAME_HISTORY = f"""{SENSOR_ROWS},
names AS (
    SELECT entity_id, timestamp, max(friendly_name_str) AS name FROM bronze
    WHERE entity_id IS NOT NULL AND friendly_name_str IS NOT NULL GROUP BY ALL
),
renames AS (
    SELECT * FROM names
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY entity_id ORDER BY timestamp)
)
SELECT entity_id, (row_number() OVER entity)::INT AS version, name AS friendly_name_str,
    timestamp AS valid_from, lead(timestamp) OVER entity AS valid_to
FROM renames WINDOW entity AS (PARTITION BY entity_id ORDER BY timestamp)
"""

ENTITY_FAMILIES = f"""{SENSOR_ROWS},
entities AS (
    SELECT entity_id, max(timestamp) AS last_at FROM bronze WHERE entity_id IS NOT NULL GROUP BY ALL
),
names AS (
    SELECT DISTINCT entity_id, split_part(entity_id, '_', 1) AS site, friendly_name_str AS name
    FROM bronze WHERE friendly_name_str <> ''
),
links AS MATERIALIZED (
    SELECT DISTINCT a.entity_id AS here, b.entity_id AS there
    FROM names a JOIN names b USING (site, name)
),
reached AS (
    SELECT entity_id, entity_id AS member FROM entities
    UNION
    SELECT entity_id, there FROM reached JOIN links ON here = member
)
SELECT r.entity_id, min(member) AS family_id, count(*) AS family_size,
    first(member ORDER BY last_at DESC, member) AS current_id
FROM reached r JOIN entities e ON e.entity_id = member GROUP BY ALL
"""

REPORTING_GAPS = f"""{SENSOR_ROWS}
SELECT entity_id, timestamp AS gap_start,
    lead(timestamp) OVER (PARTITION BY entity_id ORDER BY timestamp) AS gap_end,
    (epoch_us(coalesce(gap_end, (SELECT max(timestamp) FROM bronze))) - epoch_us(timestamp)) / 1e6
        AS gap_seconds
FROM electrical WHERE entity_id IS NOT NULL QUALIFY gap_seconds > 21600
"""

STUCK_RUNS = f"""{READINGS},
gauges AS (
    SELECT entity_id, measurement, timestamp, max(n) AS n FROM samples
    WHERE measurement IN ('W', 'kW', 'V', 'A', 'mA') GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id, measurement ORDER BY timestamp)
        - row_number() OVER (PARTITION BY entity_id, measurement, n ORDER BY timestamp) AS island
    FROM gauges
)
SELECT entity_id, measurement, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    n AS stuck_value, count(*) AS reading_count
FROM islands WHERE n <> 0 GROUP BY entity_id, measurement, n, island HAVING count(*) >= 8
"""

HIGH_VOLUME_ENTITIES = f"""{SENSOR_ROWS}
SELECT date, entity_id, (sum(count(*)) OVER (PARTITION BY date))::BIGINT AS day_rows,
    count(*) AS row_estimate
FROM bronze WHERE entity_id IS NOT NULL GROUP BY date, entity_id
QUALIFY row_estimate >= 0.015::DOUBLE * day_rows
"""
