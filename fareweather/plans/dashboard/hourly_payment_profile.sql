SELECT pickup_hour, time_of_day, payment_method, avg(round(fare_amount * 100)) / 100 AS avg_fare,
    count(*) AS trips
FROM clean_trips
GROUP BY ALL
