SELECT window_start, count(*) FILTER (t.bad_duration) AS bad_duration,
    count(*) FILTER (NOT t.bad_duration AND t.stationary) AS stationary,
    count(*) FILTER (NOT t.bad_duration AND NOT t.stationary AND t.outside_box) AS outside_box,
    count(*) FILTER (NOT t.bad_duration AND NOT t.stationary AND NOT t.outside_box) AS kept
FROM (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM judged WHERE pickup_datetime IS NOT NULL
) AS t
GROUP BY window_start
