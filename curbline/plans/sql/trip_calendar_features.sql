SELECT id, pickup_datetime, hour_key, day_of_month, hour_of_day, day_of_week, part_of_day,
    weekend_or_weekday, weekday_rush_hour, legacy_day_of_week, legacy_weekend_or_weekday,
    legacy_weekday_rush_hour
FROM labeled
