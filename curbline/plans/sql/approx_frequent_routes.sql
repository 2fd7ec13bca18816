SELECT floor(pickup_longitude * 64)::INT AS pickup_x, floor(pickup_latitude * 64)::INT AS pickup_y,
    floor(dropoff_longitude * 64)::INT AS dropoff_x, floor(dropoff_latitude * 64)::INT AS dropoff_y,
    count(*) AS estimated_trips, (SELECT count(*) FROM clean) AS total_trips
FROM clean GROUP BY pickup_x, pickup_y, dropoff_x, dropoff_y
HAVING count(*) * 200 >= (SELECT count(*) FROM clean)
