SELECT zone_no, hour_start, count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals,
    sum(sum(change)) OVER (PARTITION BY zone_no ORDER BY hour_start)::BIGINT AS running_balance
FROM (
    SELECT unnest([pickup_zone, dropoff_zone]) AS zone_no, unnest([-1, 1]) AS change,
        unnest([pickup_hour, date_trunc('hour', dropoff_datetime)]) AS hour_start
    FROM zoned
    WHERE layout = 'fine' AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
)
GROUP BY zone_no, hour_start
