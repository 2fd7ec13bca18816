SELECT pickup_hour, count(*) AS trip_count, coalesce(reading_count, 0) AS reading_count,
    source_row AS first_source_row,
    CASE WHEN source_row IS NULL THEN 'missing'
        WHEN (isfinite(temperature) AND isfinite(pressure) AND isfinite(precipitation)) IS NOT TRUE
            THEN 'incomplete'
        WHEN reading_count > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM with_weather WHERE pickup_hour IS NOT NULL GROUP BY ALL
