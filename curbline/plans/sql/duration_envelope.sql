SELECT distance_bin, count(*) AS trip_count, min(trip_duration) AS min_duration,
    min(log_duration) AS min_log_duration, first(id ORDER BY trip_duration, id) AS quickest_id,
    max(km * 3600 / trip_duration) AS top_speed_kmh
FROM clean GROUP BY distance_bin
