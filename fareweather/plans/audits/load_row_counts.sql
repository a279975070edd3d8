SELECT 'raw.trips' AS table_name, count(*) AS row_count FROM judged_trips WHERE is_raw
UNION ALL
SELECT 'raw.weather', count(*) FROM weather_days
