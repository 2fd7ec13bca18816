SELECT f[1] AS id, integers[2] AS vendor_id, times[3] AS pickup_datetime,
    times[4] AS dropoff_datetime, integers[5]::INT AS passenger_count,
    coordinates[6] AS pickup_longitude, coordinates[7] AS pickup_latitude,
    coordinates[8] AS dropoff_longitude, coordinates[9] AS dropoff_latitude,
    f[10] AS store_and_fwd_flag, integers[11] AS trip_duration
FROM trip_records WHERE reason IS NULL
