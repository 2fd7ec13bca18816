SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude,
    pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration,
    temperature, pressure, precipitation
FROM with_weather WHERE source_row IS NOT NULL
