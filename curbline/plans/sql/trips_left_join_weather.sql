SELECT id, pickup_datetime, trip_duration, source_row, temperature, pressure, precipitation
FROM clean LEFT JOIN weather ON hour_key = obs_hour
