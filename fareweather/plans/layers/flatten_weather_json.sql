SELECT r.site, strftime(start_date, '%Y-%m') AS file_month, r.fetched_at, request_id,
    (place - 1)::INTEGER AS position, weather_date, temp_max_c, temp_min_c, precipitation,
    wind_speed, weather_code
FROM readings r JOIN weather_responses USING (request_id)
