WITH raw AS (
    SELECT tpep_pickup_datetime AS pickup, fare_amount AS fare, tip_amount AS tip, payment_type
    FROM judged_trips
    WHERE is_raw
)
SELECT count(*) AS total_rows, min(pickup) AS earliest_pickup, max(pickup) AS latest_pickup,
    round(min(fare) * 100) / 100 AS min_fare, round(max(fare) * 100) / 100 AS max_fare,
    round(avg(fare) * 100) / 100 AS avg_fare, round(avg(tip) * 100) / 100 AS avg_tip,
    avg(if(payment_type = 1, 100, 0)) AS pct_card_payments
FROM raw
