SELECT site, strftime(weather_date, '%Y-%m') AS weather_month, count(*) AS days,
    if(abs(avg(temp_max_c)) <= 1e-9, 0, avg(temp_max_c)) AS avg_high_c,
    sum(precipitation) AS total_rain_mm,
    count(*) FILTER (precipitation > 5 OR weather_code BETWEEN 71 AND 77) AS bad_days
FROM latest_readings
GROUP BY ALL
