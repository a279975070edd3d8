SELECT file_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) AS distinct_count, min(value) + 0 AS min_value,
    max(value) + 0 AS max_value, avg(value) AS mean_value
FROM taxi_trips UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, payment_type, ratecodeid
    )
)
GROUP BY ALL
