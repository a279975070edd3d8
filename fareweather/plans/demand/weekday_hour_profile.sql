WITH weekdays AS (
    SELECT dayofweek(pickup_date) AS day_of_week, count(DISTINCT pickup_date) AS dates
    FROM clean_trips
    GROUP BY ALL
)
SELECT day_of_week, pickup_hour, count(*) AS trips, trips / dates AS avg_trips,
    avg(seconds / 60) AS avg_duration_min,
    sum(trip_distance) / sum(seconds / 3600) AS fleet_speed_mph
FROM clean_trips JOIN weekdays ON day_of_week = dayofweek(pickup_date)
GROUP BY day_of_week, pickup_hour, dates
