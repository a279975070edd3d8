WITH sorted AS (
    SELECT pulocationid, list_sort(list(fare_amount)) AS v FROM clean_trips GROUP BY ALL
),
boxes AS (
    SELECT *, [
        v[floor(r)::INT] + (r - floor(r)) * (v[ceil(r)::INT] - v[floor(r)::INT])
        FOR r IN [least(greatest(len(v) * k / 4 + 0.5, 1), len(v)) FOR k IN [1, 2, 3]]
    ] AS q
    FROM sorted
)
SELECT pulocationid, len(v) AS trips, q[1] AS q1, q[2] AS median, q[3] AS q3,
    len([fare FOR fare IN v IF fare < q[1] - 1.5 * (q[3] - q[1]) - 1e-6]) AS low_outliers,
    len([fare FOR fare IN v IF fare > q[3] + 1.5 * (q[3] - q[1]) + 1e-6]) AS high_outliers
FROM boxes
