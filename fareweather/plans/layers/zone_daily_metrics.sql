SELECT pickup_date, pulocationid, count(*) AS total_trips,
    sum(passenger_count) AS total_passengers, sum(total_amount) AS total_revenue,
    avg(tip_share) AS avg_tip_pct, avg(mph) AS avg_speed_mph,
    avg(if(payment_type = 1, 100, 0)) AS pct_card_payments, is_bad AS is_bad_weather_day
FROM clean_trips LEFT JOIN study_days USING (pickup_date)
GROUP BY ALL
