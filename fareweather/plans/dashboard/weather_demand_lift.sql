SELECT count(*) FILTER (NOT w.is_bad) AS fair_days, count(*) FILTER (w.is_bad) AS bad_days,
    avg(trips) FILTER (NOT w.is_bad) AS fair_avg_trips,
    avg(trips) FILTER (w.is_bad) AS bad_avg_trips,
    (bad_avg_trips - fair_avg_trips) / fair_avg_trips * 100 AS lift_pct
FROM study_days JOIN labelled_weather w ON weather_date = pickup_date
