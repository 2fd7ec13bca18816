SELECT labeled_by, floor(dropoff_longitude * 256)::INT AS cell_x,
    floor(dropoff_latitude * 256)::INT AS cell_y, zone_no, count(*) AS trip_count
FROM (
    SELECT *, unnest(['pickup', 'dropoff']) AS labeled_by,
        unnest([pickup_zone, dropoff_zone]) AS zone_no
    FROM zoned WHERE layout = 'k3'
)
GROUP BY ALL
