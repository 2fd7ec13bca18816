SELECT pickup_hour AS hour_start, pickup_zone, dropoff_zone, count(*) AS trip_count
FROM zoned WHERE layout = 'k3' AND pickup_datetime IS NOT NULL GROUP BY ALL
