SELECT pickup_date, file_month, row_number() OVER so_far AS revision, count(*) AS added_trips,
    (sum(count(*)) OVER so_far)::BIGINT AS total_trips,
    sum(sum(total_amount)) OVER so_far AS total_revenue
FROM clean_trips
GROUP BY pickup_date, file_month
WINDOW so_far AS (PARTITION BY pickup_date ORDER BY file_month)
