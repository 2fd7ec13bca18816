-- Bands of latitude are about 1.1 km wide, so a nearby point lies in the same band or the next.
WITH ends AS (
    SELECT trip_no, log_duration, unnest([true, false]) AS is_pickup,
        unnest([pickup_longitude, dropoff_longitude]) AS x,
        unnest([pickup_latitude, dropoff_latitude]) AS y
    FROM (SELECT *, row_number() OVER () AS trip_no FROM clean)
),
places AS (
    SELECT *, floor(latitude * 100) + unnest([-1, 0, 1]) AS band
    FROM landmarks WHERE isfinite(longitude) AND isfinite(latitude)
),
visits AS (
    SELECT landmark_id, log_duration, bool_or(is_pickup) AS starts, bool_or(NOT is_pickup) AS stops
    FROM ends JOIN places ON floor(y * 100) = band
    WHERE 2 * 6371 * asin(sqrt(
        sin(radians(y - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(y)) * sin(radians(x - longitude) / 2) ** 2
    )) <= 0.5
    GROUP BY landmark_id, trip_no, log_duration
)
SELECT landmark_id, count(*) FILTER (starts) AS pickups, count(*) FILTER (stops) AS dropoffs,
    count(*) FILTER (starts AND stops) AS both_ends,
    avg(log_duration) FILTER (starts) AS avg_log_duration
FROM landmarks LEFT JOIN visits USING (landmark_id) GROUP BY landmark_id
