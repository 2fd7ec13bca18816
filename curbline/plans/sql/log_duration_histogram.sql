WITH limits AS (
    SELECT log_duration AS x, min(x) OVER () AS least_x, max(x) OVER () AS greatest_x,
        least_x - if(least_x = greatest_x, 0.5, 0) AS low,
        greatest_x + if(least_x = greatest_x, 0.5, 0) AS high
    FROM clean
),
binned AS (SELECT *, least(floor((x - low) / (high - low) * 30), 29)::INT AS bin_no FROM limits)
SELECT bin_no, low + (high - low) * bin_no / 30 AS lower_edge,
    low + (high - low) * (bin_no + 1) / 30 AS upper_edge, count(x) AS trip_count
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM (SELECT DISTINCT low, high FROM limits))
LEFT JOIN binned USING (bin_no, low, high)
GROUP BY ALL
