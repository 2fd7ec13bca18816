SELECT pickup_zone, part_of_day,
    row_number() OVER (PARTITION BY pickup_zone, part_of_day ORDER BY count(*) DESC, dropoff_zone
    )::INT AS destination_rank,
    dropoff_zone, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone, part_of_day) AS share
FROM zoned WHERE layout = 'fine' AND pickup_datetime IS NOT NULL
GROUP BY pickup_zone, part_of_day, dropoff_zone
QUALIFY destination_rank <= 3
