-- Sums are taken in whole hundredths, and a quotient a/b is rounded as (2a + b) // 2b.
WITH sums AS (
    SELECT pickup_date, count(*) AS n, sum(passenger_count) AS riders, count(tip_pct) AS tipped,
        sum((total_amount * 100)::HUGEINT) AS paid,
        sum((tip_pct * 100)::HUGEINT) AS tips,
        sum((trip_distance_miles * 100)::HUGEINT) AS miles,
        sum((trip_duration_minutes * 100)::HUGEINT) AS durations,
        sum((avg_speed_mph * 100)::HUGEINT) AS speeds,
        count(*) FILTER (payment_method = 'Credit card') AS cards,
        histogram(time_of_day) AS dayparts
    FROM staged_trips
    GROUP BY ALL
)
SELECT pickup_date, n AS total_trips, riders AS total_passengers, paid / 100 AS total_revenue,
    (2 * paid + n) // (2 * n) / 100 AS avg_fare,
    sign(tips) * ((2 * abs(tips) + 10 * tipped) // (20 * tipped)) / 10 AS avg_tip_pct,
    (2 * miles + n) // (2 * n) / 100 AS avg_distance_miles,
    (2 * durations + 10 * n) // (20 * n) / 10 AS avg_duration_min,
    (2 * speeds + 10 * n) // (20 * n) / 10 AS avg_speed_mph,
    (2000 * cards + n) // (2 * n) / 10 AS pct_card_payments,
    coalesce(dayparts['Morning rush'], 0)::BIGINT AS morning_rush_trips,
    coalesce(dayparts['Evening rush'], 0)::BIGINT AS evening_rush_trips,
    coalesce(dayparts['Night'], 0)::BIGINT AS night_trips,
    temp_avg_c, temp_max_c, temp_min_c, precipitation_mm, wind_speed_kmh, weather_label,
    is_bad_weather_day, if(is_bad_weather_day, paid / 100, NULL) AS bad_weather_revenue
FROM sums LEFT JOIN staged_weather ON weather_date = pickup_date
