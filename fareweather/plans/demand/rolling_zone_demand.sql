WITH zone_days AS (
    SELECT pulocationid, pickup_date, count(*) AS n, sum(total_amount) AS revenue
    FROM clean_trips
    GROUP BY ALL
)
SELECT d.pulocationid, d.pickup_date, d.n AS trips,
    (sum(past.n) FILTER (past.pickup_date > d.pickup_date - 7))::BIGINT AS trips_7d,
    sum(past.revenue) FILTER (past.pickup_date > d.pickup_date - 7) AS revenue_7d,
    max(if(past.pickup_date = d.pickup_date - 7, past.n, 0)) AS trips_week_before,
    (d.n - trips_week_before) / nullif(trips_week_before, 0) * 100 AS change_pct
FROM zone_days d JOIN zone_days past
    ON past.pulocationid IS NOT DISTINCT FROM d.pulocationid
    AND past.pickup_date BETWEEN d.pickup_date - 7 AND d.pickup_date
GROUP BY d.pulocationid, d.pickup_date, d.n
