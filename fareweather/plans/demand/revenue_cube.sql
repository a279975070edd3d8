SELECT coalesce(t.pickup_month, 'All') AS pickup_month,
    coalesce(t.time_of_day, 'All') AS time_of_day,
    coalesce(t.payment_method, 'All') AS payment_method, count(*) AS trips,
    sum(total_amount) AS revenue, avg(total_amount) AS avg_fare,
    count(DISTINCT pickup_date) AS active_days
FROM clean_trips t
GROUP BY CUBE (t.pickup_month, t.time_of_day, t.payment_method)
HAVING count(*) > 0
