SELECT DISTINCT * EXCLUDE (file_month) FROM taxi_trips
