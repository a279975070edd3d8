SELECT site, weather_date, temp_max_c, temp_min_c, precipitation, wind_speed, weather_code,
    request_id, fetched_at
FROM latest_readings
