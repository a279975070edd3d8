WITH bad AS (
    FROM study_days WHERE is_bad
),
starts AS (
    SELECT pickup_date AS start_date
    FROM bad
    WHERE pickup_date - 1 NOT IN (SELECT pickup_date FROM bad)
),
spells AS (
    SELECT start_date, max(pickup_date) AS end_date, count(*) AS days, avg(trips) AS avg_trips
    FROM bad ASOF JOIN starts ON pickup_date >= start_date
    GROUP BY ALL
)
SELECT *,
    (SELECT trips FROM study_days WHERE pickup_date = start_date - 1) AS trips_day_before,
    (SELECT trips FROM study_days WHERE pickup_date = end_date + 1) AS trips_day_after
FROM spells
