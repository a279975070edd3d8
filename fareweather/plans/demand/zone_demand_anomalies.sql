WITH zone_days AS (
    SELECT pulocationid, pickup_date, count(*) AS n
    FROM clean_trips SEMI JOIN study_days USING (pickup_date)
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT pulocationid, pickup_date, is_bad, coalesce(n, 0) AS trips
    FROM (SELECT DISTINCT pulocationid FROM zone_days)
    JOIN study_days ON true
    LEFT JOIN zone_days USING (pulocationid, pickup_date)
),
usual AS (
    SELECT pulocationid, dayofweek(pickup_date) AS weekday, median(trips) AS usual_trips,
        greatest(mad(trips::DOUBLE), 1) AS spread
    FROM series
    GROUP BY ALL
)
SELECT pulocationid, pickup_date, trips, usual_trips, (trips - usual_trips) / spread AS score,
    is_bad AS is_bad_weather_day
FROM series JOIN usual USING (pulocationid)
WHERE weekday = dayofweek(pickup_date)
