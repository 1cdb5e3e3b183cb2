"""DuckDB reference SQL for the price queries."""

from meterlake.queries.shared_sql import PRICE_BARS

BTC_DAILY_SILVER = f"""{PRICE_BARS}
SELECT fecha, close AS precio_cierre, high AS maximo, low AS minimo, volumefrom AS volumen_btc
FROM current_bars WHERE fsym = 'BTC' AND tsym = 'USD'
"""

BTC_LATEST_BARS = f"""{PRICE_BARS}
SELECT time, close, high, low, open, volumefrom, volumeto,
    bar ->> 'conversionType' AS conversionType, bar ->> 'conversionSymbol' AS conversionSymbol, fecha
FROM bars WHERE fsym = 'BTC' AND tsym = 'USD' AND fecha IS NOT NULL
QUALIFY rank() OVER (PARTITION BY fecha ORDER BY fetched_at DESC, response_id DESC) = 1
"""

_SILVER_COLUMNS = """
    fsym, tsym, fecha, close AS precio_cierre, high AS maximo, low AS minimo, volumefrom AS volumen
"""

ALL_PAIRS_WITH_RESPONSE = (
    f"{PRICE_BARS} SELECT {_SILVER_COLUMNS}, response_id FROM current_bars"
)

ALL_PAIRS_WITH_FETCH_TIME = (
    f"{PRICE_BARS} SELECT {_SILVER_COLUMNS}, fetched_at FROM current_bars"
)

RESPONSE_STATUSES = f"""{PRICE_BARS}
SELECT response_id,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN (doc ->> 'Response') = 'Error' THEN 'api_error'
        WHEN json_type(doc, '$.Data.Data') <> 'ARRAY' THEN 'bad_shape'
        WHEN json_array_length(doc, '$.Data.Data') > 0 THEN 'ok'
        ELSE 'empty' END AS status,
    CASE WHEN status = 'api_error' THEN doc ->> 'Message' END AS message,
    CASE WHEN status = 'ok' THEN json_array_length(doc, '$.Data.Data') ELSE 0 END::BIGINT AS bar_count
FROM price_documents
"""

DECODED_BARS = f"""{PRICE_BARS}
SELECT response_id, bar_index::INT AS bar_index, time, fecha,
    close, high, low, open, volumefrom, volumeto,
    concat_ws(',',
        CASE WHEN close IS NULL AND (bar ->> 'close') IS NOT NULL THEN 'close' END,
        CASE WHEN high IS NULL AND (bar ->> 'high') IS NOT NULL THEN 'high' END,
        CASE WHEN low IS NULL AND (bar ->> 'low') IS NOT NULL THEN 'low' END,
        CASE WHEN open IS NULL AND (bar ->> 'open') IS NOT NULL THEN 'open' END,
        CASE WHEN time IS NULL AND (bar ->> 'time') IS NOT NULL THEN 'time' END,
        CASE WHEN volumefrom IS NULL AND (bar ->> 'volumefrom') IS NOT NULL THEN 'volumefrom' END,
        CASE WHEN volumeto IS NULL AND (bar ->> 'volumeto') IS NOT NULL THEN 'volumeto' END
    ) AS rejected_fields
FROM bars
"""

BAR_PROBLEMS = f"""{PRICE_BARS},
flagged AS (
    SELECT b.fsym, b.tsym, b.fecha, unnest([
        CASE WHEN b.open + b.high + b.low + b.close + b.volumefrom + b.volumeto IS NULL
            THEN 'missing_amount' END,
        CASE WHEN b.open < 0 OR b.high < 0 OR b.low < 0 OR b.close < 0 OR b.volumefrom < 0
            OR b.volumeto < 0 THEN 'negative_amount' END,
        CASE WHEN b.close = 0 THEN 'zero_close' END,
        CASE WHEN b.high < b.low OR b.high < b.open OR b.high < b.close OR b.low > b.open
            OR b.low > b.close THEN 'bad_range' END,
        CASE WHEN abs(b.open - p.close) > 0.01 * p.close THEN 'open_jump' END
    ]) AS problem, b.response_id
    FROM finite_bars b
    LEFT JOIN priced p ON p.fsym = b.fsym AND p.tsym = b.tsym AND p.fecha = b.fecha - 1
)
SELECT * FROM flagged WHERE problem IS NOT NULL
"""

CLOSE_REVISIONS = f"""{PRICE_BARS},
per_response AS (
    SELECT * FROM bars WHERE fecha IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY response_id, fecha ORDER BY time DESC, bar_index DESC
    ) = 1
),
versions AS (
    SELECT *, close <> lag(close) OVER (
        PARTITION BY fsym, tsym, fecha ORDER BY fetched_at, response_id
    ) AS changed
    FROM per_response WHERE isfinite(close)
)
SELECT fsym, tsym, fecha, count(*) AS version_count, count(*) FILTER (changed) AS change_count,
    first(close ORDER BY fetched_at, response_id) AS first_close,
    last(close ORDER BY fetched_at, response_id) AS last_close,
    coalesce(max(fetched_at) FILTER (changed), min(fetched_at)) AS settled_at
FROM versions GROUP BY ALL
"""

FILLED_CALENDAR = f"""{PRICE_BARS},
calendar AS (
    SELECT fsym, tsym,
        unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM priced GROUP BY fsym, tsym
)
SELECT c.fsym, c.tsym, c.fecha, p.close, p.fecha AS source_day, p.fecha < c.fecha AS carried
FROM calendar c ASOF JOIN priced p ON p.fsym = c.fsym AND p.tsym = c.tsym AND p.fecha <= c.fecha
"""

PERIOD_BARS = f"""{PRICE_BARS}
SELECT fsym, tsym, period, date_trunc(period, fecha)::DATE AS period_start, count(*) AS day_count,
    first(open ORDER BY fecha) FILTER (open IS NOT NULL) AS open, max(high) AS high,
    min(low) AS low, last(close ORDER BY fecha) AS close, sum(volumefrom) AS volumefrom,
    sum(volumeto) AS volumeto
FROM (SELECT *, unnest(['week', 'month']) AS period FROM priced) GROUP BY ALL
"""

_DAILY_CLOSE_RATIOS = f"""{PRICE_BARS},
ratios AS (
    SELECT d.fsym, d.tsym, d.fecha, d.close, d.close / p.close AS ratio
    FROM priced d
    LEFT JOIN priced p ON p.fsym = d.fsym AND p.tsym = d.tsym AND p.fecha = d.fecha - 1
)"""

ROLLING_STATS = f"""{_DAILY_CLOSE_RATIOS}
SELECT fsym, tsym, fecha, close, ratio - 1 AS daily_return,
    avg(close) OVER (pair RANGE INTERVAL 6 DAYS PRECEDING) AS mean_7d,
    stddev_samp(ratio - 1) OVER (pair RANGE INTERVAL 29 DAYS PRECEDING) AS volatility_30d,
    close / max(close) OVER pair - 1 AS drawdown
FROM ratios WINDOW pair AS (PARTITION BY fsym, tsym ORDER BY fecha)
"""

MOVING_AVERAGES = f"""{PRICE_BARS},
steps AS MATERIALIZED (
    SELECT fsym, tsym, fecha, close,
        row_number() OVER (PARTITION BY fsym, tsym ORDER BY fecha) AS step
    FROM priced
),
smoothed AS (
    SELECT *, close AS ema_12, close AS ema_26 FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, ema_12 + 2 / 13 * (s.close - ema_12), ema_26 + 2 / 27 * (s.close - ema_26)
    FROM smoothed e JOIN steps s ON s.fsym = e.fsym AND s.tsym = e.tsym AND s.step = e.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
"""

NEXT_DAY_REGRESSIONS = f"""{_DAILY_CLOSE_RATIOS},
pairs AS (
    SELECT d.fsym, d.tsym, ln(d.ratio) AS y, ln(p.ratio) AS x
    FROM ratios d JOIN ratios p ON p.fsym = d.fsym AND p.tsym = d.tsym AND p.fecha = d.fecha - 1
    WHERE p.ratio IS NOT NULL
),
fits AS (
    SELECT fsym, tsym, count(*) AS sample_count, regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY ALL HAVING count(*) >= 20 AND max(x) - min(x) > 0.000001
)
SELECT fits.*, close * exp(intercept + slope * ln(ratio)) AS next_close
FROM fits JOIN ratios USING (fsym, tsym)
QUALIFY fecha = max(fecha) OVER (PARTITION BY fsym, tsym)
"""

BETAS = f"""{_DAILY_CLOSE_RATIOS}
SELECT p.fsym, p.tsym, count(*) AS sample_count, regr_slope(ln(p.ratio), ln(m.ratio)) AS beta,
    nullif(corr(ln(p.ratio), ln(m.ratio)), 'nan') AS correlation
FROM ratios p JOIN ratios m ON m.fecha = p.fecha AND m.fsym = 'BTC' AND m.tsym = 'USD'
WHERE p.ratio IS NOT NULL AND m.ratio IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
"""

DAYS_TO_REFETCH = f"""{PRICE_BARS},
calendar AS (
    SELECT fsym, tsym,
        unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM (
        SELECT fsym, tsym, fecha FROM current_bars
        UNION ALL SELECT fsym, tsym, timezone('UTC', fetched_at)::DATE FROM price_responses
    ) GROUP BY fsym, tsym
),
listings AS (
    SELECT fsym, tsym, min(fecha) AS listed_on FROM current_bars WHERE isfinite(close) AND close > 0 GROUP BY ALL
),
lacking AS (
    SELECT fsym, tsym, fecha, response_id,
        fecha - (row_number() OVER (PARTITION BY fsym, tsym ORDER BY fecha))::INT AS stretch
    FROM calendar LEFT JOIN current_bars USING (fsym, tsym, fecha) LEFT JOIN listings USING (fsym, tsym)
    WHERE (
        fetched_at::DATE > fecha
        AND (isfinite(close) AND close > 0 OR close = 0 AND (fecha < listed_on) IS NOT FALSE)
    ) IS NOT TRUE
)
SELECT fsym, tsym, min(fecha) AS first_day, max(fecha) AS last_day,
    count(response_id) AS unusable_days
FROM lacking GROUP BY fsym, tsym, stretch
"""
