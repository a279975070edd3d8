SELECT site, count(*) AS days, min(weather_date) AS start_date, max(weather_date) AS end_date,
    round(avg(temp_max_c) * 10) / 10 AS avg_high_c,
    round(sum(precipitation) * 10) / 10 AS total_rain_mm
FROM latest_readings
GROUP BY site
