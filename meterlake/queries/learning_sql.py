"""DuckDB reference SQL for the models that have a closed-form solution."""

from meterlake.queries.shared_sql import READINGS

POWER_ANOMALIES = f"""{READINGS},
history AS (SELECT *, hour(timestamp) AS hour_of_day FROM power WHERE timestamp < '2024-03-06'),
centres AS (
    SELECT entity_id, hour_of_day, list(watts ORDER BY watts)[(count(*) + 1) // 2] AS expected_watts
    FROM history GROUP BY ALL HAVING count(*) >= 10
),
spreads AS (
    SELECT entity_id, hour_of_day, expected_watts,
        list_sort(list(abs(watts - expected_watts)))[(count(*) + 1) // 2] AS spread
    FROM history JOIN centres USING (entity_id, hour_of_day) GROUP BY ALL
)
SELECT p.entity_id, timestamp, watts, expected_watts,
    abs(watts - expected_watts) / (1.4826 * spread + 1) AS score
FROM power p JOIN spreads s ON s.entity_id = p.entity_id AND hour_of_day = hour(timestamp)
WHERE timestamp >= '2024-03-06' AND round(score, 6) > 6
"""

TEMPERATURE_REGRESSIONS = f"""{READINGS},
days AS (
    FROM (SELECT entity_id, site, day, avg(watts) AS y FROM power GROUP BY ALL)
    JOIN (
        SELECT site, day, avg(amount) AS x FROM readings WHERE quantity = 'temperature' GROUP BY ALL
    ) USING (site, day)
),
fits AS (
    SELECT entity_id, count(*) AS day_count, regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS intercept
    FROM days GROUP BY ALL HAVING count(*) >= 7 AND max(x) - min(x) > 0.001
)
SELECT fits.*, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse
FROM fits JOIN days USING (entity_id) GROUP BY ALL
"""
