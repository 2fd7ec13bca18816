SELECT holdout, feature, count(*) AS trip_count, favg(x) AS mean_value,
    stddev_pop(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM feature_rows UNPIVOT (x FOR feature IN (
    trip_duration, log_great_circle, passenger_count, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, temperature, pressure, precipitation
))
GROUP BY holdout, feature
