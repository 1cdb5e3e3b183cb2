"""Shared fragments of the DuckDB reference SQL that the tests compare query results against.

The constants provide common table expressions (CTEs) and predicates for the statements to build on.
Timestamps are converted to naive UTC so that results do not depend on the connection's time zone.
"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

ELECTRICAL = "IN ('voltage', 'power', 'energy', 'current')"


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a double, allowing NaN and infinity."""
    pattern = f"(?i) *({_DECIMAL}|nan|[+-]?inf(inity)?) *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN trim({expr})::DOUBLE END"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces non-finite values of a double expression with NULL."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


SENSOR_ROWS = f"""
WITH RECURSIVE
bronze AS (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM sensor_bronze),
legacy AS (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM sensor_legacy),
refetch AS (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM sensor_refetch),
numbered AS (SELECT *, {finite_or_null(number("value"))} AS n FROM bronze),
electrical AS (SELECT * FROM numbered WHERE device_class_str {ELECTRICAL}),
mixed AS (
    SELECT *, false AS is_legacy FROM bronze
    UNION ALL BY NAME
    SELECT * REPLACE (
        replace(value::VARCHAR, 'nan', 'NaN') AS value, friendly_name::VARCHAR AS friendly_name
    ), true AS is_legacy FROM legacy
),
replaced AS (
    SELECT * FROM bronze WHERE date NOT IN (SELECT date FROM refetch WHERE date IS NOT NULL)
    UNION ALL BY NAME
    SELECT * EXCLUDE (row_id) FROM refetch WHERE date IS NOT NULL
)"""

READING_JOIN_CONDITION = """
    a.date = b.date AND a.timestamp IS NOT DISTINCT FROM b.timestamp
    AND a.entity_id IS NOT DISTINCT FROM b.entity_id
    AND a.measurement IS NOT DISTINCT FROM b.measurement
"""

LATEST_CHANGES = f"""{SENSOR_ROWS},
changes AS (
    SELECT * FROM refetch WHERE timestamp IS NOT NULL AND date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY date, timestamp, entity_id, measurement)
)"""

READINGS = f"""{SENSOR_ROWS},
samples AS (
    SELECT *, split_part(entity_id, '_', 1) AS site, timestamp::DATE AS day,
        CASE measurement WHEN 'kW' THEN n * 1000 WHEN 'Wh' THEN n / 1000 WHEN 'mA' THEN n / 1000
            ELSE n END AS amount,
        CASE WHEN (device_class_str || ' ' || measurement) IN (
            'power W', 'power kW', 'energy kWh', 'energy Wh', 'voltage V', 'current A',
            'current mA', 'temperature °C'
        ) THEN device_class_str END AS quantity,
        regexp_replace(entity_id, '_[^_]*$', '') AS device
    FROM numbered WHERE entity_id IS NOT NULL AND n IS NOT NULL
),
readings AS (
    SELECT quantity, entity_id, site, day, timestamp, max(amount) AS amount
    FROM samples GROUP BY ALL
),
power AS (
    SELECT entity_id, site, day, timestamp, amount AS watts FROM readings WHERE quantity = 'power'
),
counters AS (
    SELECT *, lag(amount) OVER (PARTITION BY entity_id ORDER BY timestamp) AS before
    FROM readings WHERE quantity = 'energy'
),
uses AS (
    SELECT *, CASE WHEN before IS NULL THEN 0 WHEN amount < before THEN amount
        ELSE amount - before END AS used
    FROM counters
)"""

_AMOUNTS = ("close", "high", "low", "open", "volumefrom", "volumeto")
_DECODED_AMOUNTS = ", ".join(
    number(f"(bar ->> '{name}')") + f" AS {name}" for name in _AMOUNTS
)
_FINITE_AMOUNTS = ", ".join(f"{finite_or_null(name)} AS {name}" for name in _AMOUNTS)

PRICE_TABLES = f"""
price_documents AS (
    SELECT response_id, timezone('UTC', fetched_at) AS fetched_at, fsym, tsym,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM price_responses
),
listed_bars AS (
    SELECT * EXCLUDE (doc), unnest(doc -> '$.Data.Data[*]') AS bar,
        generate_subscripts(doc -> '$.Data.Data[*]', 1) - 1 AS bar_index
    FROM price_documents WHERE (doc ->> 'Response') IS DISTINCT FROM 'Error'
),
typed_bars AS (
    SELECT *, {_DECODED_AMOUNTS},
        CASE WHEN json_type(bar, 'time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(trunc((bar ->> 'time')::DOUBLE) AS BIGINT)
            WHEN regexp_full_match(bar ->> 'time', ' *[+-]?[0-9]+ *')
                THEN try_cast(bar ->> 'time' AS BIGINT) END AS time
    FROM listed_bars WHERE json_type(bar) = 'OBJECT'
),
bars AS (
    SELECT *, CASE WHEN time BETWEEN -62135596800 AND 253402300799
        THEN DATE '1970-01-01' + floor(time / 86400)::INT END AS fecha
    FROM typed_bars
),
current_bars AS (
    SELECT * FROM bars WHERE fecha IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fsym, tsym, fecha
        ORDER BY fetched_at DESC, response_id DESC, time DESC, bar_index DESC
    ) = 1
),
finite_bars AS (SELECT fsym, tsym, fecha, response_id, {_FINITE_AMOUNTS} FROM current_bars),
priced AS (SELECT * FROM finite_bars WHERE close > 0)"""

PRICE_BARS = f"WITH RECURSIVE {PRICE_TABLES}"

_ISO_TIME = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d(:?\d\d)?)?)?"

SERIES_POINTS = rf"""{SENSOR_ROWS},
documents AS (
    SELECT response_id, timezone('UTC', fetched_at) AS fetched_at, site,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM series_responses
),
listed_series AS (
    SELECT * EXCLUDE (doc), unnest(doc -> '$.series[*]') AS one,
        generate_subscripts(doc -> '$.series[*]', 1) - 1 AS series_index
    FROM documents
),
series AS (
    SELECT * EXCLUDE (one), one ->> 'name' AS name, one -> 'tags' AS tags,
        one ->> '$.columns[*]' AS names, one -> '$.values[*]' AS value_rows
    FROM listed_series
),
points AS (
    SELECT * EXCLUDE (value_rows), unnest(value_rows) -> '$[*]' AS cells,
        generate_subscripts(value_rows, 1) - 1 AS row_index
    FROM series
),
assignments AS (
    SELECT response_id, fetched_at, series_index, row_index,
        names[i] AS column_name, cells[i] AS cell, i AS turn
    FROM (SELECT *, generate_subscripts(names, 1) AS i FROM points)
    UNION ALL
    SELECT response_id, fetched_at, series_index, row_index,
        'measurement', to_json(name), len(names) + 1
    FROM points WHERE name IS NOT NULL
    UNION ALL
    SELECT response_id, fetched_at, series_index, row_index,
        'tag_' || tag, tags -> ('/' || tag), len(names) + 1
    FROM (SELECT *, unnest(json_keys(tags)) AS tag FROM points)
),
cells AS (
    SELECT *, cell ->> '$' AS cell_text FROM assignments
    QUALIFY turn = max(turn) OVER (PARTITION BY response_id, series_index, row_index, column_name)
),
time_columns AS (
    SELECT response_id, CASE WHEN bool_or('_time' IN names) THEN '_time'
        WHEN bool_or('timestamp' IN names) THEN 'timestamp'
        WHEN bool_or('time' IN names) THEN 'time' END AS time_column
    FROM points GROUP BY ALL
),
folded AS (
    SELECT response_id, fetched_at, series_index, row_index, time_column,
        max(cell_text) FILTER (column_name = time_column) AS time_text,
        max(cell_text) FILTER (column_name = 'measurement') AS measurement,
        max(cell_text) FILTER (column_name = 'entity_id') AS entity_id,
        max(cell_text) FILTER (column_name = 'device_class_str') AS device_class_str,
        max(cell_text) FILTER (column_name = 'value') AS value,
        coalesce(string_agg(column_name || '=' || cell_text, '|' ORDER BY column_name) FILTER (
            column_name NOT IN (
                time_column, 'measurement', 'entity_id', 'value', 'result', 'table', '_start',
                '_stop', 'timestamp', 'date'
            )
        ), '') AS other_cells
    FROM points
    LEFT JOIN cells USING (response_id, fetched_at, series_index, row_index)
    JOIN time_columns USING (response_id)
    GROUP BY ALL
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '{_ISO_TIME}') THEN
        CASE WHEN regexp_matches(time_text, ':.*[Z+-]')
            THEN timezone('UTC', try_cast(time_text AS TIMESTAMPTZ))
            ELSE try_cast(time_text AS TIMESTAMP) END
        END AS timestamp
    FROM folded
),
dated AS (SELECT *, timestamp::DATE AS date FROM timed WHERE timestamp IS NOT NULL),
latest_points AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY timestamp, entity_id, measurement
        ORDER BY fetched_at DESC, response_id DESC, series_index DESC, row_index DESC
    ) = 1
)"""

LOOKBACK_WINDOWS = """
spans AS (
    SELECT run_id, timezone('UTC', requested_at) AS window_end,
        regexp_extract(
            coalesce(lookback, '5h'), '^ *([0-9]+)(ms|s|m|h|d|w) *$', ['amount', 'unit']
        ) AS span,
        epoch_us(requested_at) - try_cast(span['amount'] AS BIGINT)::HUGEINT * 1000 * CASE span['unit']
            WHEN 'ms' THEN 1 WHEN 's' THEN 1000 WHEN 'm' THEN 60000 WHEN 'h' THEN 3600000
            WHEN 'd' THEN 86400000 WHEN 'w' THEN 604800000 END AS micros
    FROM run_requests WHERE job = 'bronze'
),
windows AS (
    SELECT run_id, window_end, coalesce(micros >= 0, false) AS valid,
        CASE WHEN micros >= 0 THEN make_timestamp(micros::BIGINT) END AS window_start
    FROM spans
)"""
