WITH thresholds AS (
    SELECT unnest([0, 1, 2, 5, 10, 20])::BIGINT AS threshold_mm
),
days AS (
    SELECT threshold_mm, trips,
        (precipitation > threshold_mm OR weather_code BETWEEN 71 AND 77) IS TRUE AS is_wet
    FROM thresholds, (FROM study_days JOIN weather_days ON weather_date = pickup_date)
)
SELECT threshold_mm, count(*) FILTER (NOT is_wet) AS fair_days,
    count(*) FILTER (is_wet) AS bad_days, avg(trips) FILTER (NOT is_wet) AS fair_avg_trips,
    avg(trips) FILTER (is_wet) AS bad_avg_trips,
    (bad_avg_trips - fair_avg_trips) / fair_avg_trips * 100 AS lift_pct
FROM thresholds LEFT JOIN days USING (threshold_mm)
GROUP BY threshold_mm
