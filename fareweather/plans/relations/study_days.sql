SELECT pickup_date, trips, bool_or(is_bad) AS is_bad
FROM (SELECT pickup_date, count(*) AS trips FROM clean_trips GROUP BY ALL)
JOIN labelled_weather ON weather_date = pickup_date
GROUP BY pickup_date, trips
