SELECT file_month, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    payment_type, ratecodeid
FROM (FROM taxi_trips UNION ALL BY NAME FROM incoming_trips)
