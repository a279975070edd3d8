SELECT pickup_date, count(*) AS total_trips, precipitation, is_bad AS is_bad_weather_day, request_id
FROM clean_trips LEFT JOIN labelled_weather ON weather_date = pickup_date
GROUP BY ALL
