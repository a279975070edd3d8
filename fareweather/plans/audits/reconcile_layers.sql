SELECT file_month, count(*) AS landed_rows, count(*) FILTER (is_raw) AS raw_rows,
    count(*) FILTER (is_clean) AS staged_rows,
    (
        SELECT count(*)
        FROM clean_trips c LEFT JOIN weather_days ON weather_date = c.pickup_date
        WHERE c.file_month = t.file_month
    ) AS mart_trips,
    coalesce(sum(total_amount), 0) AS landed_revenue,
    coalesce(sum(total_amount) FILTER (is_raw), 0) AS raw_revenue,
    coalesce(sum(total_amount) FILTER (is_clean), 0) AS staged_revenue
FROM judged_trips t
GROUP BY file_month
