SELECT * FROM staged_weather
