-- Adding 0 turns a rounded -0.0 into 0.0.
SELECT tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at, pickup_date,
    pickup_hour, dayofweek(pickup_date) AS day_of_week, passenger_count,
    round(trip_distance * 100) / 100 AS trip_distance_miles,
    round(seconds / 60 * 100) / 100 AS trip_duration_minutes,
    round(fare_amount * 100) / 100 AS fare_amount,
    round(tip_amount * 100) / 100 + 0 AS tip_amount,
    round(total_amount * 100) / 100 AS total_amount,
    round(tip_share * 10) / 10 + 0 AS tip_pct,
    round(mph * 10) / 10 AS avg_speed_mph,
    payment_method, time_of_day
FROM clean_trips
