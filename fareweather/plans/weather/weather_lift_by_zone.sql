WITH zones AS (
    SELECT pulocationid, count(*) FILTER (NOT is_bad) AS fair_trips,
        count(*) FILTER (is_bad) AS bad_trips,
        fair_trips / (SELECT nullif(count(*), 0) FROM study_days WHERE NOT is_bad)
            AS fair_avg_trips,
        bad_trips / (SELECT nullif(count(*), 0) FROM study_days WHERE is_bad) AS bad_avg_trips
    FROM clean_trips JOIN study_days USING (pickup_date)
    GROUP BY pulocationid
)
SELECT *, (bad_avg_trips - fair_avg_trips) / nullif(fair_avg_trips, 0) * 100 AS lift_pct FROM zones
