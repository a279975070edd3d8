SELECT * FROM weather_days
UNION ALL BY NAME
SELECT weather_date, temp_max_c, temp_min_c, precipitation, wind_speed, weather_code
FROM latest_readings
WHERE site = 'city' AND weather_date NOT IN (SELECT weather_date FROM weather_days)
