WITH records AS (
    SELECT DISTINCT * EXCLUDE (file_month) FROM judged_trips
),
standing AS (
    SELECT pickup_date, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
        dolocationid, total_amount
    FROM records
    WHERE is_clean
    EXCEPT ALL
    SELECT pickup_date, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
        dolocationid, -total_amount
    FROM records
    WHERE total_amount < 0
),
steps AS (
    SELECT pickup_date, total_amount, 'loaded' AS step FROM clean_trips
    UNION ALL SELECT pickup_date, total_amount, 'distinct' FROM records WHERE is_clean
    UNION ALL SELECT pickup_date, total_amount, 'net' FROM standing
)
SELECT pickup_date, count(*) FILTER (step = 'loaded') AS loaded_trips,
    loaded_trips - count(*) FILTER (step = 'distinct') AS surplus_copies,
    count(*) FILTER (step = 'distinct') - count(*) FILTER (step = 'net') AS refunded_trips,
    count(*) FILTER (step = 'net') AS net_trips,
    sum(if(step = 'loaded', total_amount, 0)) AS loaded_revenue,
    sum(if(step = 'net', total_amount, 0)) AS net_revenue
FROM steps
GROUP BY pickup_date
