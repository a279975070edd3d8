WITH dated AS (
    SELECT pickup_date AS calendar_date, NULL AS is_bad FROM clean_trips
    UNION ALL
    SELECT weather_date, is_bad FROM labelled_weather
)
SELECT calendar_date, count(*) - count(is_bad) AS trips, count(is_bad) AS weather_rows,
    CASE
        WHEN weather_rows = 0 THEN 'no weather'
        WHEN trips = 0 THEN 'no trips'
        WHEN count(DISTINCT is_bad) = 2 THEN 'conflicting'
        WHEN weather_rows > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status,
    if(weather_rows = 0, 0, trips * (weather_rows - 1)) AS overcounted_trips
FROM dated
GROUP BY calendar_date
