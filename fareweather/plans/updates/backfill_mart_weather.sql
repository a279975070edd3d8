SELECT pickup_date, total_trips, total_revenue, precipitation_mm, temp_avg_c, weather_label,
    is_bad_weather_day, bad_weather_revenue,
    weather_label IS NOT NULL AND pickup_date NOT IN (SELECT weather_date FROM weather_days)
        AS backfilled
FROM mart
