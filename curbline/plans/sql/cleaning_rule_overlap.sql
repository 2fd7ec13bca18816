SELECT bad_duration, stationary, outside_box, count(*) AS trip_count FROM judged GROUP BY ALL
