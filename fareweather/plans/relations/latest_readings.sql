SELECT * FROM readings
QUALIFY row_number() OVER (
    PARTITION BY site, weather_date ORDER BY fetched_at DESC, request_id DESC, place DESC
) = 1
