SELECT * FROM taxi_trips WHERE file_month NOT IN (SELECT file_month FROM incoming_trips)
UNION ALL BY NAME
SELECT * FROM incoming_trips
