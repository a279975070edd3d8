WITH old_edition AS (
    FROM taxi_trips WHERE file_month IN (SELECT file_month FROM incoming_trips)
),
new_edition AS (
    FROM incoming_trips WHERE file_month IN (SELECT file_month FROM taxi_trips)
),
marked AS (
    SELECT *, 'old' AS side FROM old_edition
    UNION ALL SELECT *, 'new' FROM new_edition
    UNION ALL SELECT *, 'both' FROM (FROM old_edition INTERSECT ALL FROM new_edition)
)
SELECT file_month, tpep_pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
    count(*) FILTER (side = 'both') AS unchanged_rows,
    old_rows - unchanged_rows AS removed_rows, new_rows - unchanged_rows AS added_rows
FROM marked
GROUP BY file_month, pickup_date
