-- Every landed row, and whether it reaches the raw layer and the mart.
SELECT *,
    tpep_pickup_datetime::DATE AS pickup_date,
    (
        epoch(date_trunc('second', tpep_dropoff_datetime))
        - epoch(date_trunc('second', tpep_pickup_datetime))
    )::BIGINT AS seconds,
    (passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0) IS TRUE
        AS is_raw,
    (
        is_raw AND fare_amount BETWEEN 2.5 AND 500 AND trip_distance BETWEEN 0.1 AND 100
        AND seconds BETWEEN 60 AND 14400 AND passenger_count BETWEEN 1 AND 6
    ) IS TRUE AS is_clean
FROM landed_trips
