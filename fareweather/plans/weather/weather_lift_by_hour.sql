WITH slots AS (
    SELECT slot >= 24 AS is_weekend, slot % 24 AS pickup_hour FROM range(48) t(slot)
),
hours AS (
    SELECT pickup_date, pickup_hour, count(*) AS n FROM clean_trips GROUP BY ALL
)
SELECT is_weekend, pickup_hour,
    count(*) FILTER (NOT is_bad) AS fair_days, count(*) FILTER (is_bad) AS bad_days,
    avg(coalesce(n, 0)) FILTER (NOT is_bad) AS fair_avg_trips,
    avg(coalesce(n, 0)) FILTER (is_bad) AS bad_avg_trips,
    (bad_avg_trips - fair_avg_trips) / nullif(fair_avg_trips, 0) * 100 AS lift_pct
FROM slots
LEFT JOIN study_days ON is_weekend = (isodow(pickup_date) > 5)
LEFT JOIN hours USING (pickup_date, pickup_hour)
GROUP BY is_weekend, pickup_hour
