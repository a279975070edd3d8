WITH gaps AS (
    SELECT file_month, vendorid, total_amount - list_sum([
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee
    ]) AS gap
    FROM judged_trips
    WHERE is_raw
)
SELECT file_month, vendorid, count(*) AS trips, count(*) FILTER (gap > 0.005) AS over_trips,
    count(*) FILTER (gap < -0.005) AS under_trips,
    sum(if(gap > 0.005, gap, 0)) AS over_amount, sum(if(gap < -0.005, -gap, 0)) AS under_amount
FROM gaps
GROUP BY ALL
