WITH records AS (
    SELECT * EXCLUDE (file_month), count(*) AS copies, count(DISTINCT file_month) AS source_files,
        min(file_month) AS first_file_month
    FROM taxi_trips
    GROUP BY ALL
)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount,
    copies, source_files, first_file_month
FROM records
WHERE copies > 1
