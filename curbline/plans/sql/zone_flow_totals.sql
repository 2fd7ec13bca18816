SELECT kind, trip_count, trip_count / nullif((SELECT count(*) FROM clean), 0) AS share
FROM (
    SELECT count(*) FILTER (pickup_zone = dropoff_zone) AS intra,
        count(*) FILTER (pickup_zone <> dropoff_zone) AS inter, count(*) AS total
    FROM zoned WHERE layout = 'k3'
) UNPIVOT (trip_count FOR kind IN (intra, inter, total))
