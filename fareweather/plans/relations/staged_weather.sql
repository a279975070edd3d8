-- Adding 0 turns a rounded -0.0 into 0.0.
SELECT weather_date,
    round(w.temp_max_c * 10) / 10 + 0 AS temp_max_c,
    round(w.temp_min_c * 10) / 10 + 0 AS temp_min_c,
    round((w.temp_max_c + w.temp_min_c) / 2 * 10) / 10 + 0 AS temp_avg_c,
    round(precipitation * 100) / 100 + 0 AS precipitation_mm,
    round(wind_speed * 10) / 10 + 0 AS wind_speed_kmh,
    weather_label, is_bad AS is_bad_weather_day
FROM labelled_weather w
