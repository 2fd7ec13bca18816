SELECT distance_bin, floor(log_duration / 0.25)::INT AS duration_bin, count(*) AS trip_count
FROM clean GROUP BY ALL
