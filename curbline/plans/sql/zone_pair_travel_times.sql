SELECT pickup_zone, dropoff_zone, weekday_rush_hour, count(*) AS trip_count,
    avg(log_duration) AS avg_log_duration, avg(km) AS avg_km,
    median(trip_duration::DOUBLE) AS median_duration
FROM zoned WHERE layout = 'k3' AND pickup_datetime IS NOT NULL GROUP BY ALL
