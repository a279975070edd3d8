SELECT * FROM weather_days
