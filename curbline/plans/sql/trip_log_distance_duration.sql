SELECT id, trip_duration, km, log_km, log_duration FROM clean
