SELECT pickup_date, total_revenue, total_trips, is_bad_weather_day FROM mart
