SELECT 'reopened' AS phase, * FROM taxi_trips
UNION ALL BY NAME
SELECT 'reloaded' AS phase, * FROM taxi_trips
WHERE file_month NOT IN (SELECT file_month FROM incoming_trips)
UNION ALL BY NAME
SELECT 'reloaded' AS phase, * FROM incoming_trips
