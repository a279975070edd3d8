WITH layers AS (
    SELECT 'landed' AS layer, count(*) AS n, count(fare_amount) AS filled FROM taxi_trips
    UNION ALL
    SELECT 'raw', count(*), count(fare_amount) FROM judged_trips WHERE is_raw
)
SELECT layer, 'fare_amount' AS column_name, n AS checked_rows, n - filled AS failures,
    n = filled AS passed
FROM layers
