WITH profiles AS (
    SELECT 'trips' AS dataset,
        MAP {
            'total_rows': count(*),
            'min_fare': round(min(fare_amount) * 100) / 100,
            'max_fare': round(max(fare_amount) * 100) / 100,
            'avg_fare': round(avg(fare_amount) * 100) / 100,
            'avg_tip': round(avg(tip_amount) * 100) / 100,
            'pct_card_payments': avg(if(payment_type = 1, 100, 0))
        } AS numbers,
        MAP {
            'earliest_pickup': min(tpep_pickup_datetime),
            'latest_pickup': max(tpep_pickup_datetime)
        } AS times
    FROM judged_trips
    WHERE is_raw
    UNION ALL
    SELECT 'weather',
        MAP {
            'days': count(*),
            'avg_high_c': round(avg(temp_max_c) * 10) / 10,
            'total_rain_mm': round(sum(precipitation) * 10) / 10
        },
        MAP {'start_date': min(weather_date)::TIMESTAMP, 'end_date': max(weather_date)::TIMESTAMP}
    FROM weather_days
)
SELECT dataset, metric, numbers[metric] AS number_value, times[metric] AS time_value
FROM (SELECT *, unnest(map_keys(numbers) || map_keys(times)) AS metric FROM profiles)
