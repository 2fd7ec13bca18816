SELECT day_of_week, part_of_day, weekday_rush_hour, count(*) AS trip_count,
    avg(log_duration) AS avg_log_duration, max(pickup_datetime) AS latest_pickup
FROM timed GROUP BY ALL
