SELECT pickup_date, precipitation_mm, total_trips, weather_label, total_revenue, avg_fare,
    temp_avg_c
FROM mart
