WITH pairs AS (
    FROM unnest(['precipitation_mm', 'temp_avg_c', 'wind_speed_kmh']) d(driver),
        unnest(['total_trips', 'total_revenue', 'avg_tip_pct', 'avg_speed_mph']) m(metric)
),
points AS (
    FROM (FROM mart UNPIVOT (x FOR driver IN (precipitation_mm, temp_avg_c, wind_speed_kmh)))
    UNPIVOT (y FOR metric IN (total_trips, total_revenue, avg_tip_pct, avg_speed_mph))
)
SELECT driver, metric, count(x) AS days,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope
FROM pairs LEFT JOIN points USING (driver, metric)
GROUP BY ALL
