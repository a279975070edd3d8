-- The days of the latest valid response for each site and start month.
WITH winners AS (
    SELECT request_id, strftime(start_date, '%Y-%m') AS file_month
    FROM checked_responses
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY site, file_month ORDER BY fetched_at DESC, request_id DESC
    ) = 1
)
SELECT site, file_month, weather_date, temp_max_c, temp_min_c, precipitation, wind_speed,
    weather_code
FROM readings JOIN winners USING (request_id)
