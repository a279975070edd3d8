SELECT pulocationid, dolocationid, count(*) FILTER (NOT is_bad) AS fair_trips,
    count(*) FILTER (is_bad) AS bad_trips,
    median(seconds) FILTER (NOT is_bad) AS fair_median_seconds,
    median(seconds) FILTER (is_bad) AS bad_median_seconds,
    (bad_median_seconds - fair_median_seconds) / fair_median_seconds * 100 AS slowdown_pct
FROM clean_trips JOIN study_days USING (pickup_date)
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
HAVING count(DISTINCT is_bad) = 2
