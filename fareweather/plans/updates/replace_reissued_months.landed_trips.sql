SELECT *, false AS is_new FROM taxi_trips
UNION ALL BY NAME
SELECT *, true AS is_new FROM incoming_trips
