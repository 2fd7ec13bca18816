SELECT pickup_datetime::DATE AS pickup_date, count(*) FILTER (NOT is_merged) AS count_before,
    count(*) FILTER (is_merged) AS trip_count,
    avg(ln(trip_duration)) FILTER (is_merged) AS avg_log_duration
FROM (
    SELECT *, false AS is_merged FROM trips
    UNION ALL
    SELECT * EXCLUDE (update_id), true FROM merged
)
WHERE pickup_datetime IS NOT NULL AND trip_duration BETWEEN 180 AND 21600
    AND (pickup_longitude <> dropoff_longitude OR pickup_latitude <> dropoff_latitude)
    AND pickup_longitude BETWEEN -74.03 AND -73.75 AND pickup_latitude BETWEEN 40.63 AND 40.85
    AND dropoff_longitude BETWEEN -74.03 AND -73.75 AND dropoff_latitude BETWEEN 40.63 AND 40.85
GROUP BY pickup_date
