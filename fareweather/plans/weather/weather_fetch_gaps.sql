WITH missing AS (
    SELECT site, start_date + unnest(range(end_date - start_date + 1))::INT AS day
    FROM weather_responses
    EXCEPT
    SELECT site, weather_date
    FROM latest_readings
    WHERE temp_max_c + temp_min_c + precipitation + wind_speed + weather_code IS NOT NULL
),
starts AS (
    SELECT site, day AS start_date FROM missing EXCEPT SELECT site, day + 1 FROM missing
)
SELECT m.site, start_date, max(day) AS end_date, count(*) AS days
FROM missing m ASOF JOIN starts s ON m.site = s.site AND day >= start_date
GROUP BY ALL
