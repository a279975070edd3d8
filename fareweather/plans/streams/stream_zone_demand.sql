SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips,
    sum(passenger_count) AS passengers, sum(total_amount) AS revenue
FROM clean_trips
GROUP BY ALL
