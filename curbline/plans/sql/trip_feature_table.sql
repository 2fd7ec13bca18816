SELECT id, passenger_count, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    trip_duration, temperature, pressure, precipitation, day_of_month, day_of_week, part_of_day,
    weekend_or_weekday, weekday_rush_hour, log_great_circle, holdout
FROM feature_rows
