WITH visits AS (
    SELECT *, [
            2 * 6371 * asin(sqrt(
                sin(radians(p[2] - y) / 2) ** 2
                + cos(radians(y)) * cos(radians(p[2])) * sin(radians(p[1] - x) / 2) ** 2
            )) <= 2
            FOR p IN [[pickup_longitude, pickup_latitude], [dropoff_longitude, dropoff_latitude]]
        ] AS near
    FROM (
        SELECT *, unnest(['JFK', 'LGA']) AS airport, unnest([-73.79, -73.87])::DOUBLE AS x,
            unnest([40.64, 40.78])::DOUBLE AS y
        FROM timed
    )
)
SELECT airport,
    CASE WHEN near[1] AND near[2] THEN 'within' WHEN near[1] THEN 'from' ELSE 'to' END AS direction,
    part_of_day, count(*) AS trip_count, avg(log_duration) AS avg_log_duration, avg(km) AS avg_km
FROM visits WHERE near[1] OR near[2] GROUP BY ALL
