SELECT file_month, count(*) FILTER (is_raw) AS total_rows,
    count(*) FILTER (NOT is_raw) AS rejected_rows,
    min(tpep_pickup_datetime) FILTER (is_raw) AS earliest_pickup,
    max(tpep_pickup_datetime) FILTER (is_raw) AS latest_pickup,
    min(fare_amount) FILTER (is_raw) AS min_fare, max(fare_amount) FILTER (is_raw) AS max_fare,
    avg(fare_amount) FILTER (is_raw) AS avg_fare, avg(tip_amount) FILTER (is_raw) AS avg_tip,
    avg(if(payment_type = 1, 100, 0)) FILTER (is_raw) AS pct_card_payments
FROM judged_trips
GROUP BY ALL
