SELECT unnest(['Morning rush', 'Evening rush', 'Night']) AS period,
    unnest([avg(morning_rush_trips), avg(evening_rush_trips), avg(night_trips)]) AS avg_trips
FROM mart
