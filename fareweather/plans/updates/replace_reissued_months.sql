SELECT file_month,
    CASE
        WHEN NOT bool_or(is_new) THEN 'kept'
        WHEN bool_and(is_new) THEN 'added'
        ELSE 'replaced'
    END AS action,
    count(*) FILTER (is_raw AND NOT is_new) AS rows_before,
    count(*) FILTER (is_raw AND stays) AS rows_after,
    coalesce(sum(total_amount) FILTER (is_raw AND stays), 0) AS revenue_after
FROM (SELECT *, is_new = bool_or(is_new) OVER (PARTITION BY file_month) AS stays FROM judged_trips)
GROUP BY file_month
