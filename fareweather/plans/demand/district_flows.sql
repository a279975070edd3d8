SELECT pickup_month, origin.district AS from_district, destination.district AS to_district,
    count(*) AS trips,
    count(*) FILTER (origin.is_airport OR destination.is_airport) AS airport_trips,
    sum(total_amount) AS revenue,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, from_district) AS pct_of_origin
FROM clean_trips
LEFT JOIN zones AS origin ON origin.zone_id = pulocationid
LEFT JOIN zones AS destination ON destination.zone_id = dolocationid
GROUP BY pickup_month, from_district, to_district
