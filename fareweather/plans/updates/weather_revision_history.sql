WITH openings AS (
    SELECT *, row(temp_max_c, temp_min_c, precipitation, wind_speed, weather_code) AS reading
    FROM readings
    WINDOW w AS (PARTITION BY site, weather_date ORDER BY fetched_at, request_id, place)
    QUALIFY row_number() OVER w = 1 OR reading IS DISTINCT FROM lag(reading) OVER w
)
SELECT site, weather_date, row_number() OVER w AS version, temp_max_c, temp_min_c, precipitation,
    wind_speed, weather_code, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM openings
WINDOW w AS (PARTITION BY site, weather_date ORDER BY fetched_at, request_id, place)
