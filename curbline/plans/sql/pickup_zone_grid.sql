SELECT floor(pickup_longitude * 256)::INT AS cell_x, floor(pickup_latitude * 256)::INT AS cell_y,
    pickup_zone, count(*) AS trip_count
FROM zoned WHERE layout = 'k3' GROUP BY ALL
