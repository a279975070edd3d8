-- One running count over all time; the changes of 0 make it visible at each midnight.
WITH changes AS (
    SELECT
        unnest([
            date_trunc('second', tpep_pickup_datetime),
            date_trunc('second', tpep_dropoff_datetime),
            pickup_date::TIMESTAMP
        ]) AS moment,
        unnest([1, -1, 0]) AS change
    FROM clean_trips
),
levels AS (
    SELECT moment, count(*) FILTER (change = 1) AS pickups,
        sum(sum(change)) OVER (ORDER BY moment) AS under_way
    FROM changes
    GROUP BY moment
)
SELECT moment::DATE AS pickup_date, sum(pickups)::BIGINT AS trips,
    max(under_way)::BIGINT AS peak_trips, first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
GROUP BY ALL
HAVING trips > 0
