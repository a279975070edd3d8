-- The mart's days with weather, each beside the quartiles of its cohort.
WITH days AS (
    SELECT pickup_date, total_trips,
        if(is_bad_weather_day, 'Bad weather', 'Fair weather') AS cohort
    FROM mart
    WHERE is_bad_weather_day IS NOT NULL
),
sorted AS (
    SELECT cohort, list_sort(list(total_trips)) AS v FROM days GROUP BY ALL
),
boxes AS (
    SELECT cohort, [
        v[floor(r)::INT] + (r - floor(r)) * (v[ceil(r)::INT] - v[floor(r)::INT])
        FOR r IN [least(greatest(len(v) * k / 4 + 0.5, 1), len(v)) FOR k IN [1, 2, 3]]
    ] AS q
    FROM sorted
)
SELECT *,
    total_trips NOT BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_outlier
FROM days JOIN boxes USING (cohort)
