SELECT part_of_day, row_number() OVER (ORDER BY part_of_day)::INT AS sort_order,
    count(*) AS trip_count, avg(log_duration) AS avg_log_duration,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature
FROM with_weather WHERE source_row IS NOT NULL GROUP BY part_of_day
