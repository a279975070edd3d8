SELECT *,
    hour(tpep_pickup_datetime) AS pickup_hour,
    strftime(pickup_date, '%Y-%m') AS pickup_month,
    trip_distance / (seconds / 3600) AS mph,
    tip_amount / fare_amount * 100 AS tip_share,
    coalesce(
        MAP {1: 'Credit card', 2: 'Cash', 3: 'No charge', 4: 'Dispute'}[payment_type], 'Unknown'
    ) AS payment_method,
    CASE
        WHEN pickup_hour < 6 THEN 'Late night'
        WHEN pickup_hour < 10 THEN 'Morning rush'
        WHEN pickup_hour < 16 THEN 'Midday'
        WHEN pickup_hour < 20 THEN 'Evening rush'
        ELSE 'Night'
    END AS time_of_day
FROM judged_trips
WHERE is_clean
