-- uses: property_facts
WITH hourly AS (
    SELECT property_id, event_hour, avg(avg_temperature_c) AS x, sum(total_power_kwh) AS y
    FROM property_facts
    GROUP BY ALL
)
SELECT
    property_id,
    count(*) AS hour_count,
    CASE WHEN max(x) - min(x) >= 1e-6 THEN regr_slope(y, x) END AS slope,
    CASE WHEN max(x) - min(x) >= 1e-6 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN least(max(x) - min(x), max(y) - min(y)) >= 1e-6 THEN corr(y, x) END AS correlation
FROM hourly
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY property_id
HAVING count(*) >= 24
