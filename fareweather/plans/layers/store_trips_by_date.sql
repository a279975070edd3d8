SELECT pickup_date, count(*) AS trips, count(DISTINCT file_month) AS source_files,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM clean_trips
GROUP BY ALL
