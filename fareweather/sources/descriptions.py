"""Descriptions of the warehouse's tables, views and columns, stored as catalog comments."""

RELATIONS = {
    "landing.trip_files": "The monthly trip files as they were delivered",
    "landing.weather_files": "The files of daily weather readings as they were delivered",
    "landing.weather_months": "The days of the latest valid response per site and start month",
    "raw.trips": "Meter records with positive riders, distance, fare and total, repeats included",
    "raw.weather": "The city's daily readings with their condition label; a date can repeat",
    "raw.distinct_trips": "Each delivered meter record once",
    "raw.current_weather": "The latest reading of each site and day",
    "raw.weather_history": "Every version of each site's daily reading, and when it was current",
    "quarantine.trips": "Records that loading or staging rejects, with the first rule they break",
    "quarantine.weather_responses": "Responses that cannot be ingested, with the reason",
    "staging.trips": "Plausible trips with duration, speed, tip share, payment and time of day",
    "staging.weather": "Rounded daily weather with mean temperature and bad-weather flag",
    "staging.trips_by_date": "The staged trips, stored with one folder per pickup date",
    "marts.daily_metrics": "Volume, revenue and trip quality of each day, with its weather",
    "marts.file_day_totals": "Sums per monthly file and pickup date, for updating the daily mart",
    "marts.zone_daily_metrics": "Volume, revenue and trip quality per day and pickup zone",
    "marts.file_quality": "The quality report of each monthly file",
    "marts.zone_hours": "Trips, riders and revenue per pickup zone and hour",
    "marts.daily_corrections": "How each monthly file stated or restated a day's totals",
    "marts.trip_weather_days": "Each day's trips beside its latest weather reading",
}

# Keyed by name only, since a column has the same meaning in every table and view.
COLUMNS = {
    "file_month": "Month of the file that delivered the row",
    "tpep_pickup_datetime": "Timestamp when meter engaged",
    "tpep_dropoff_datetime": "Local time at which the trip ended",
    "passenger_count": "Riders, as entered in the cab",
    "trip_distance": "Miles by the meter",
    "fare_amount": "Meter fare",
    "extra": "Extra charges, in dollars",
    "mta_tax": "Transit tax, in dollars",
    "tip_amount": "Tip, in dollars; cash tips are not recorded",
    "tolls_amount": "Tolls, in dollars",
    "improvement_surcharge": "Improvement surcharge, in dollars",
    "total_amount": "What the rider paid in all, in dollars",
    "payment_type": "1 card, 2 cash, 3 no charge, 4 dispute",
    "ratecodeid": "Tariff; 1 is the standard rate",
    "pickup_at": "Local time at which the trip began",
    "dropoff_at": "Local time at which the trip ended",
    "pickup_date": "Local day of the pickup",
    "pickup_hour": "Hour of the pickup, 0 to 23",
    "day_of_week": "0 is Sunday, 6 is Saturday",
    "trip_distance_miles": "Miles, to two decimals",
    "trip_duration_minutes": "Minutes from pickup to dropoff",
    "tip_pct": "Tip as a percentage of the meter fare",
    "avg_speed_mph": "A trip's miles per hour, or their mean over trips",
    "payment_method": "Name of the payment type",
    "time_of_day": "Part of the day in which the pickup falls",
    "weather_date": "Local day of the reading",
    "temp_max_c": "Daily high, in degrees Celsius",
    "temp_min_c": "Daily low, in degrees Celsius",
    "temp_avg_c": "Midpoint of the high and the low",
    "precipitation": "Daily sum, in millimetres",
    "precipitation_mm": "Daily sum, in millimetres, to two decimals",
    "wind_speed": "Daily maximum, in km/h",
    "wind_speed_kmh": "Daily maximum, in km/h, to one decimal",
    "weather_code": "Condition code of the weather archive",
    "weather_label": "Name of the condition",
    "is_bad_weather_day": "More than 5 mm of precipitation, or snow",
    "total_trips": "Number of clean trips",
    "total_passengers": "Their riders",
    "total_revenue": "Sum of what riders paid, in dollars",
    "avg_tip_pct": "Mean of the trips' tip percentages",
    "avg_distance_miles": "Mean miles per trip",
    "avg_duration_min": "Mean minutes per trip",
    "pct_card_payments": "Trips paid by card per 100 trips",
    "morning_rush_trips": "Pickups in hours 6 to 9",
    "evening_rush_trips": "Pickups in hours 16 to 19",
    "night_trips": "Pickups in hours 20 to 23",
    "bad_weather_revenue": "The revenue on a bad-weather day, else null",
}
