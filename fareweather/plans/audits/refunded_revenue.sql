WITH cancelled AS (
    SELECT pickup_date, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
        dolocationid, total_amount
    FROM clean_trips
    INTERSECT ALL
    SELECT pickup_date, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
        dolocationid, -total_amount
    FROM judged_trips
    WHERE total_amount < 0
),
refunds AS (
    SELECT pickup_date, count(*) AS n, sum(total_amount) AS amount FROM cancelled GROUP BY ALL
)
SELECT pickup_date, count(*) AS trips, sum(total_amount) AS gross_revenue,
    coalesce(n, 0) AS refunded_trips, coalesce(amount, 0) AS refunded_revenue
FROM clean_trips LEFT JOIN refunds USING (pickup_date)
GROUP BY pickup_date, n, amount
