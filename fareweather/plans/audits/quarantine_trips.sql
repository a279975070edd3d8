SELECT file_month, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    fare_amount, total_amount, if(is_raw, 'staging', 'load') AS stage,
    CASE
        WHEN coalesce(passenger_count, 0) <= 0 THEN 'passengers_not_positive'
        WHEN coalesce(trip_distance, 0) <= 0 THEN 'distance_not_positive'
        WHEN coalesce(fare_amount, 0) <= 0 THEN 'fare_not_positive'
        WHEN coalesce(total_amount, 0) <= 0 THEN 'total_not_positive'
        WHEN fare_amount NOT BETWEEN 2.5 AND 500 THEN 'fare_out_of_range'
        WHEN trip_distance NOT BETWEEN 0.1 AND 100 THEN 'distance_out_of_range'
        WHEN coalesce(seconds, 0) NOT BETWEEN 60 AND 14400 THEN 'duration_out_of_range'
        ELSE 'passengers_out_of_range'
    END AS reason
FROM judged_trips
WHERE NOT is_clean
