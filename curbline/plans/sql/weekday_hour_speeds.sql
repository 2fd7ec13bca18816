SELECT day_of_week, hour_of_day, weekday_rush_hour, count(*) AS trip_count,
    avg(log_duration) AS avg_log_duration, 3600 * sum(km) / sum(trip_duration) AS speed_kmh
FROM timed GROUP BY ALL
