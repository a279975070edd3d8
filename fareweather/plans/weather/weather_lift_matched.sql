SELECT bad.pickup_date, bad.trips, count(fair.trips) AS control_days,
    avg(fair.trips) AS expected_trips,
    (bad.trips - expected_trips) / expected_trips * 100 AS lift_pct
FROM study_days bad LEFT JOIN study_days fair
    ON NOT fair.is_bad AND abs(fair.pickup_date - bad.pickup_date) IN (7, 14, 21, 28)
WHERE bad.is_bad
GROUP BY bad.pickup_date, bad.trips
