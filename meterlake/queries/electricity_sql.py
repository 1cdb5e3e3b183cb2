"""DuckDB reference queries for the energy, power and power quality reports."""

from meterlake.queries.shared_sql import PRICE_TABLES, READINGS, number

DAILY_CONSUMPTION = f"""{READINGS}
SELECT entity_id, day, sum(used) AS kwh, count(*) AS reading_count,
    count(*) FILTER (amount < before) AS reset_count, arg_max(amount, timestamp) AS closing_kwh
FROM uses GROUP BY ALL
"""

TOP_CONSUMERS = f"""{READINGS},
weekly AS (
    SELECT site, date_trunc('week', day)::DATE AS week_start, entity_id, round(sum(used), 6) AS kwh
    FROM uses GROUP BY ALL
)
SELECT site, week_start,
    (row_number() OVER (PARTITION BY site, week_start ORDER BY kwh DESC, entity_id))::INT AS place,
    entity_id, kwh, kwh / nullif(sum(kwh) OVER (PARTITION BY site, week_start), 0) AS share
FROM weekly QUALIFY place <= 3
"""

CONSUMPTION_BY_MAP_CELL = f"""{READINGS},
positions AS (
    SELECT entity_id, {number("latitude")} AS lat, {number("longitude")} AS lon FROM bronze
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY entity_id ORDER BY timestamp DESC, lat DESC, lon DESC
    ) = 1
)
SELECT floor(lat)::INT AS lat_cell, floor(lon)::INT AS lon_cell, day, sum(used) AS kwh,
    count(DISTINCT entity_id) AS entity_count
FROM uses LEFT JOIN positions USING (entity_id) GROUP BY ALL
"""

COST_IN_BTC = f"""{READINGS}, {PRICE_TABLES}
SELECT site, day, kwh, close AS close_usd, kwh * 0.15 / close AS cost_btc
FROM (SELECT site, day, sum(used) AS kwh FROM uses GROUP BY ALL)
ASOF LEFT JOIN (FROM priced WHERE fsym = 'BTC' AND tsym = 'USD') ON fecha <= day
"""

INTEGRATED_POWER = f"""{READINGS},
spans AS (
    SELECT *, lead(timestamp) OVER (PARTITION BY entity_id ORDER BY timestamp) AS next_at,
        least(next_at, timestamp + INTERVAL 2 HOURS) AS ends_at
    FROM power QUALIFY next_at IS NOT NULL
),
parts AS (
    SELECT entity_id, watts, part_day, epoch_us(least(ends_at, (part_day + 1)::TIMESTAMP))
        - epoch_us(greatest(timestamp, part_day::TIMESTAMP)) AS micros
    FROM (SELECT *, unnest([day, day + 1]) AS part_day FROM spans)
)
SELECT entity_id, part_day AS day, sum(micros) / 1e6 AS covered_seconds,
    sum(watts * micros) / 3.6e12 AS kwh, sum(watts * micros) / sum(micros) AS mean_watts
FROM parts WHERE micros > 0 GROUP BY ALL
"""

HOURLY_GRID = f"""{READINGS},
hours AS (
    SELECT entity_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS seen,
        avg(watts) AS mean_watts, arg_max(watts, timestamp) AS closing
    FROM power GROUP BY ALL
),
grid AS (
    SELECT entity_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hours GROUP BY entity_id
)
SELECT entity_id, hour_start, coalesce(seen, 0) AS reading_count, mean_watts,
    last_value(closing IGNORE NULLS) OVER (
        PARTITION BY entity_id ORDER BY hour_start ROWS 6 PRECEDING
    ) AS last_watts
FROM grid LEFT JOIN hours USING (entity_id, hour_start)
"""

PEAK_DEMAND = f"""{READINGS},
loads AS (
    SELECT site, day, entity_id, time_bucket(INTERVAL 15 MINUTES, timestamp) AS starts_at,
        avg(watts) AS watts
    FROM power GROUP BY ALL
),
demands AS (
    SELECT site, day, starts_at, sum(watts) AS demand,
        max(sum(watts)) OVER (PARTITION BY site, day) AS peak
    FROM loads GROUP BY site, day, starts_at
)
SELECT site, day, count(*) AS quarter_count, max(demand) AS peak_watts,
    min(starts_at) FILTER (peak - demand <= 0.000001) AS peak_start, min(demand) AS base_watts,
    avg(demand) AS mean_watts
FROM demands GROUP BY ALL
"""

WEEKLY_PROFILE = f"""{READINGS},
standby AS (
    SELECT entity_id, list(watts ORDER BY watts)[(count(*) + 9) // 10] AS standby_watts
    FROM power GROUP BY ALL
)
SELECT entity_id, isodow(timestamp)::INT AS weekday, hour(timestamp)::INT AS hour_of_day,
    count(*) AS reading_count, avg(watts) AS mean_watts, median(watts) AS median_watts, standby_watts
FROM power JOIN standby USING (entity_id) GROUP BY ALL
"""

APPLIANCE_RUNS = f"""{READINGS},
marked AS (
    SELECT *, coalesce(
        lag(watts) OVER entity < 50 OR timestamp > lag(timestamp) OVER entity + INTERVAL 2 HOURS,
        true
    ) AS opens
    FROM power WINDOW entity AS (PARTITION BY entity_id ORDER BY timestamp)
),
running AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY entity_id ORDER BY timestamp) AS run
    FROM marked WHERE watts >= 50
)
SELECT entity_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS reading_count, max(watts) AS peak_watts, avg(watts) AS mean_watts
FROM running GROUP BY entity_id, run
"""

VOLTAGE_EPISODES = f"""{READINGS},
levels AS (
    SELECT entity_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_volts
    FROM readings WHERE quantity = 'voltage' GROUP BY ALL
),
kinds AS (
    SELECT *, CASE WHEN amount < 0.9::DOUBLE * usual_volts THEN 'sag'
        WHEN amount > 1.1::DOUBLE * usual_volts THEN 'swell' END AS kind
    FROM readings JOIN levels USING (entity_id) WHERE quantity = 'voltage'
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY timestamp)
        - row_number() OVER (PARTITION BY entity_id, kind ORDER BY timestamp) AS island
    FROM kinds
)
SELECT entity_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, kind,
    count(*) AS reading_count,
    CASE kind WHEN 'sag' THEN min(amount) ELSE max(amount) END AS extreme_volts, usual_volts
FROM islands WHERE kind IS NOT NULL GROUP BY entity_id, kind, island, usual_volts
"""

POWER_FACTORS = f"""{READINGS},
per_device AS (SELECT device, quantity, timestamp, max(amount) AS amount FROM samples GROUP BY ALL)
SELECT p.device, p.timestamp, p.amount AS watts,
    CASE WHEN p.timestamp <= v.timestamp + INTERVAL 10 MINUTES THEN v.amount END AS volts,
    CASE WHEN p.timestamp <= c.timestamp + INTERVAL 10 MINUTES THEN c.amount END AS amps,
    CASE WHEN volts > 0 AND amps > 0 THEN abs(watts) / (volts * amps) END AS power_factor
FROM (FROM per_device WHERE quantity = 'power') p
ASOF LEFT JOIN (FROM per_device WHERE quantity = 'voltage') v
    ON v.device = p.device AND v.timestamp <= p.timestamp
ASOF LEFT JOIN (FROM per_device WHERE quantity = 'current') c
    ON c.device = p.device AND c.timestamp <= p.timestamp
"""

COST_BY_BAND = f"""{READINGS}
SELECT site, date_trunc('week', day)::DATE AS week_start, band, sum(used) AS kwh,
    sum(used) * CASE band WHEN 'peak' THEN 0.30 WHEN 'standard' THEN 0.15 ELSE 0.08 END AS cost
FROM (
    SELECT *, CASE WHEN isodow(day) >= 6 OR hour(timestamp) <= 6 THEN 'off_peak'
        WHEN hour(timestamp) BETWEEN 17 AND 20 THEN 'peak' ELSE 'standard' END AS band
    FROM uses
)
GROUP BY site, week_start, band
"""

COUNTER_POWER_RECONCILIATION = f"""
WITH counted AS (
    SELECT regexp_replace(entity_id, '_[^_]*$', '') AS device, day, sum(kwh) AS counter_kwh
    FROM ({DAILY_CONSUMPTION}) GROUP BY ALL
),
integrated AS (
    SELECT regexp_replace(entity_id, '_[^_]*$', '') AS device, day, sum(abs(kwh)) AS power_kwh,
        avg(covered_seconds) / 86400 AS covered_share
    FROM ({INTEGRATED_POWER}) GROUP BY ALL
)
SELECT *, counter_kwh / nullif(power_kwh, 0) AS ratio FROM counted FULL JOIN integrated USING (device, day)
WHERE device IN (SELECT device FROM counted INTERSECT SELECT device FROM integrated)
"""

SELF_CONSUMPTION = f"""{READINGS},
spans AS (
    SELECT *, lead(timestamp) OVER (PARTITION BY entity_id ORDER BY timestamp) AS next_at,
        least(next_at, timestamp + INTERVAL 2 HOURS) AS ends_at
    FROM power QUALIFY next_at IS NOT NULL
),
parts AS (
    SELECT *, epoch_us(least(ends_at, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(timestamp, hour_start)) AS micros
    FROM (SELECT *, date_trunc('hour', timestamp) + to_hours(unnest([0, 1, 2])) AS hour_start FROM spans)
),
entity_hours AS (
    SELECT site, hour_start::DATE AS day, entity_id, hour(hour_start) AS hour_of_day,
        sum(watts * micros) / 3.6e12 AS kwh
    FROM parts WHERE micros > 0 GROUP BY site, entity_id, hour_start
),
site_hours AS (
    SELECT site, day, hour_of_day, coalesce(-sum(kwh) FILTER (kwh < 0), 0) AS made,
        coalesce(sum(kwh) FILTER (kwh > 0), 0) AS drawn
    FROM entity_hours GROUP BY ALL
)
SELECT site, day, sum(made) AS generated_kwh, sum(drawn) AS consumed_kwh,
    sum(least(made, drawn)) AS self_used_kwh, self_used_kwh / generated_kwh AS self_use_share
FROM site_hours GROUP BY site, day HAVING sum(made) > 0
"""
