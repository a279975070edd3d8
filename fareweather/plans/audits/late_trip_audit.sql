SELECT file_month, pickup_month,
    CASE
        WHEN pickup_month = 'unknown' THEN 'undated'
        WHEN pickup_month < file_month THEN 'late'
        WHEN pickup_month > file_month THEN 'early'
        ELSE 'on time'
    END AS timing,
    count(*) AS row_count, count(*) FILTER (is_clean) AS clean_trips,
    count(DISTINCT pickup_date) FILTER (is_clean) AS mart_dates
FROM (
    SELECT *, coalesce(strftime(pickup_date, '%Y-%m'), 'unknown') AS pickup_month FROM judged_trips
)
GROUP BY file_month, pickup_month
