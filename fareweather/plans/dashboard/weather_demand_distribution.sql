SELECT cohort, count(*) AS days, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(total_trips) FILTER (NOT is_outlier) AS lower_whisker,
    max(total_trips) FILTER (NOT is_outlier) AS upper_whisker,
    count(*) FILTER (is_outlier) AS outlier_days
FROM cohort_days
GROUP BY cohort, q
