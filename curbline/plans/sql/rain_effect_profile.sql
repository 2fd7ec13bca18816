SELECT CASE WHEN isfinite(precipitation) IS NOT TRUE THEN 'unknown'
        WHEN precipitation > 0 THEN 'wet' ELSE 'dry' END AS rain,
    weekday_rush_hour, count(*) AS trip_count, avg(log_duration) AS avg_log_duration,
    3600 * sum(km) / sum(trip_duration) AS speed_kmh
FROM with_weather WHERE pickup_datetime IS NOT NULL GROUP BY ALL
