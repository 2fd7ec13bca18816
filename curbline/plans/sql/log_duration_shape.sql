WITH limits AS (
    SELECT log_duration AS x, min(x) OVER () AS least_x, max(x) OVER () AS greatest_x,
        least_x - if(least_x = greatest_x, 0.5, 0) AS low,
        greatest_x + if(least_x = greatest_x, 0.5, 0) AS high
    FROM clean
),
binned AS (SELECT *, least(floor((x - low) / (high - low) * 30), 29)::INT AS bin_no FROM limits),
peak AS (
    SELECT bin_no, exp(low + (high - low) * (bin_no + 0.5) / 30) AS seconds
    FROM binned GROUP BY bin_no, low, high ORDER BY count(*) DESC, bin_no LIMIT 1
)
SELECT count(*) AS trip_count, avg(x) AS mean_log, stddev_pop(x) AS stddev_log,
    if(min(x) < max(x), avg(deviation ** 3) / stddev_pop(x) ** 3, NULL) AS skew_log,
    (SELECT bin_no FROM peak) AS peak_bin, (SELECT seconds FROM peak) AS peak_seconds
FROM (SELECT x, x - avg(x) OVER () AS deviation FROM binned)
