SELECT layout, pickup_zone, dropoff_zone, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY layout, pickup_zone) AS origin_share
FROM zoned GROUP BY layout, pickup_zone, dropoff_zone
