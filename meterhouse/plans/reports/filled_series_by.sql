-- Interpolated hourly temperature and energy of the facts, for each value of an expression.
WITH known AS (
    SELECT $arg AS series, event_hour, avg(avg_temperature_c) AS temperature, sum(total_power_kwh) AS power
    FROM fact_telemetry_hourly
    WHERE event_hour IS NOT NULL
    GROUP BY 1, 2
),
grid AS (
    SELECT series, unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR)) AS event_hour
    FROM known
    GROUP BY series
),
cells AS (
    SELECT series, event_hour, unnest(['temperature', 'power']) AS measure, unnest([temperature, power]) AS amount
    FROM grid LEFT JOIN known USING (series, event_hour)
),
points AS (SELECT * FROM cells WHERE amount IS NOT NULL),
filled AS (
    SELECT
        c.series,
        c.event_hour,
        c.measure,
        l.amount + coalesce(
            (r.amount - l.amount) * epoch(c.event_hour - l.event_hour) / epoch(r.event_hour - l.event_hour), 0
        ) AS amount,
        c.amount IS NULL AND l.amount IS NOT NULL AS is_filled
    FROM cells c
    ASOF LEFT JOIN points l ON l.series = c.series AND l.measure = c.measure AND c.event_hour >= l.event_hour
    ASOF LEFT JOIN points r ON r.series = c.series AND r.measure = c.measure AND c.event_hour < r.event_hour
)
SELECT
    series,
    event_hour,
    max(amount) FILTER (measure = 'temperature') AS temperature_c,
    max(amount) FILTER (measure = 'power') AS power_kwh,
    max(is_filled) FILTER (measure = 'temperature') AS temperature_filled,
    max(is_filled) FILTER (measure = 'power') AS power_filled
FROM filled
GROUP BY ALL
