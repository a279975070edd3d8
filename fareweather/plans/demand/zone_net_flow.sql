WITH routed AS (
    FROM clean_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
leaving AS (
    SELECT pulocationid AS zone_id, pickup_hour AS hour_of_day, count(*) AS n
    FROM routed
    GROUP BY ALL
),
arriving AS (
    SELECT dolocationid AS zone_id, hour(tpep_dropoff_datetime) AS hour_of_day, count(*) AS n
    FROM routed
    GROUP BY ALL
)
SELECT zone_id, hour_of_day, coalesce(leaving.n, 0) AS pickups, coalesce(arriving.n, 0) AS dropoffs,
    dropoffs - pickups AS net_inflow
FROM leaving FULL JOIN arriving USING (zone_id, hour_of_day)
