WITH days AS (
    SELECT pickup_datetime::DATE AS date, count(*) AS trip_count, avg(log_duration) AS mean
    FROM timed GROUP BY date
)
SELECT date AS pickup_date, trip_count, mean AS avg_log_duration,
    (SELECT avg(mean) FROM days WHERE date BETWEEN d.date - 3 AND d.date + 3) AS week_avg,
    (SELECT mean FROM days WHERE date = d.date - 7) AS previous_week,
    (SELECT count(*) FROM days WHERE abs(date - d.date) = 1 AND mean > d.mean) = 2 AS is_dip
FROM days AS d
