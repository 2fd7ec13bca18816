SELECT profile, label,
    row_number() OVER (
        PARTITION BY profile
        ORDER BY try_cast(label AS INT),
            list_position(['Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun', 'Mon'], label[:3]), label
    )::INT AS sort_order,
    count(*) AS trip_count, avg(log_duration) AS avg_log_duration
FROM (
    SELECT log_duration, day_of_month::VARCHAR AS day_of_month, day_of_week, part_of_day,
        weekend_or_weekday, weekday_rush_hour
    FROM timed
) UNPIVOT (label FOR profile IN (COLUMNS(* EXCLUDE (log_duration))))
GROUP BY profile, label
