SELECT coalesce(sum(total_trips), 0)::BIGINT AS total_trips,
    coalesce(round(sum(total_revenue), 2), 0) AS total_revenue, avg(avg_fare) AS avg_fare,
    avg(avg_tip_pct) AS avg_tip_pct, avg(pct_card_payments) AS pct_card_payments
FROM mart
