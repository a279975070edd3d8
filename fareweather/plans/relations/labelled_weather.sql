SELECT *,
    CASE
        WHEN weather_code = 0 THEN 'Clear'
        WHEN weather_code BETWEEN 1 AND 3 THEN 'Partly cloudy'
        WHEN weather_code BETWEEN 45 AND 67 THEN 'Foggy / drizzle'
        WHEN weather_code BETWEEN 71 AND 77 THEN 'Snowy'
        WHEN weather_code >= 80 THEN 'Stormy'
        ELSE 'Overcast'
    END AS weather_label,
    (precipitation > 5 OR weather_code BETWEEN 71 AND 77) IS TRUE AS is_bad
FROM landed_weather
