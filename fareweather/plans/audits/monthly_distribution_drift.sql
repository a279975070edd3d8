WITH months AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT file_month FROM clean_trips)
),
pooled AS (
    SELECT m.file_month, previous_month, t.file_month = m.file_month AS is_later,
        unnest(['fare', 'distance', 'duration']) AS measure,
        unnest([fare_amount, trip_distance, seconds]) AS value
    FROM months m JOIN clean_trips t ON t.file_month IN (m.file_month, previous_month)
    WHERE previous_month IS NOT NULL
),
shares AS (
    SELECT *,
        count(*) FILTER (is_later) OVER up_to / count(*) FILTER (is_later) OVER pair
        - count(*) FILTER (NOT is_later) OVER up_to / count(*) FILTER (NOT is_later) OVER pair
            AS gap
    FROM pooled
    WINDOW pair AS (PARTITION BY file_month, measure),
        up_to AS (PARTITION BY file_month, measure ORDER BY value)
)
SELECT file_month, measure, previous_month, count(*) FILTER (is_later) AS trips,
    count(*) FILTER (NOT is_later) AS previous_trips, max(abs(gap)) AS max_gap
FROM shares
GROUP BY ALL
