WITH labels AS (
    SELECT 'default' AS scheme, weather_label, weather_date FROM labelled_weather
    UNION
    SELECT 'with_rain', if(weather_code BETWEEN 61 AND 67, 'Rainy', weather_label), weather_date
    FROM labelled_weather
)
SELECT scheme, weather_label, count(DISTINCT pickup_date) AS days, count(*) AS trips,
    trips / days AS avg_daily_trips, avg(total_amount) AS avg_total, avg(mph) AS avg_speed_mph
FROM clean_trips JOIN labels ON weather_date = pickup_date
GROUP BY scheme, weather_label
