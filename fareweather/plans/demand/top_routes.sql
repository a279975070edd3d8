SELECT pickup_month, time_of_day,
    row_number() OVER (
        PARTITION BY pickup_month, time_of_day ORDER BY count(*) DESC, pulocationid, dolocationid
    ) AS route_rank,
    pulocationid, dolocationid, count(*) AS trips, sum(total_amount) AS revenue
FROM clean_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pickup_month, time_of_day, pulocationid, dolocationid
QUALIFY route_rank <= 10
