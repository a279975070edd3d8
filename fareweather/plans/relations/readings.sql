-- One row per array position of each valid response.
SELECT site, request_id, fetched_at, place,
    try_cast(arrays[1][place] ->> '$' AS DATE) AS weather_date,
    try_cast(arrays[2][place] AS DOUBLE) AS temp_max_c,
    try_cast(arrays[3][place] AS DOUBLE) AS temp_min_c,
    try_cast(arrays[4][place] AS DOUBLE) AS precipitation,
    try_cast(arrays[5][place] AS DOUBLE) AS wind_speed,
    try_cast(arrays[6][place] AS BIGINT) AS weather_code
FROM (
    SELECT *, generate_subscripts(arrays[1], 1) AS place
    FROM checked_responses
    WHERE reason IS NULL
)
