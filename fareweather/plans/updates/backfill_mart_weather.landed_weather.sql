SELECT * FROM weather_days
UNION ALL BY NAME
SELECT * FROM latest_readings ANTI JOIN weather_days USING (weather_date) WHERE site = 'city'
