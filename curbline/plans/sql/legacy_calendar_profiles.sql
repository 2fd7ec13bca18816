SELECT profile, label, count(*) AS trip_count, avg(log_duration) AS avg_log_duration,
    count(*) FILTER (label <> actual) AS mislabeled_trips
FROM (
    SELECT log_duration,
        unnest(['day_of_week', 'weekend_or_weekday', 'weekday_rush_hour']) AS profile,
        unnest([legacy_day_of_week, legacy_weekend_or_weekday, legacy_weekday_rush_hour]) AS label,
        unnest([day_of_week, weekend_or_weekday, weekday_rush_hour]) AS actual
    FROM timed
)
GROUP BY profile, label
