SELECT payment_method, least(greatest(floor(tip_pct / 5) * 5, -5), 50)::BIGINT AS tip_band,
    count(*) AS trips,
    count(*) * 100 / sum(count(*)) OVER (PARTITION BY payment_method) AS pct_of_method
FROM staged_trips
WHERE tip_pct IS NOT NULL
GROUP BY payment_method, tip_band
