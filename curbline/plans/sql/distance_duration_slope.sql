SELECT count(*) AS trip_count,
    if(min(log_km) < max(log_km), regr_slope(log_duration, log_km), NULL) AS slope,
    if(slope IS NOT NULL, regr_intercept(log_duration, log_km), NULL) AS intercept,
    if(slope IS NOT NULL AND min(trip_duration) < max(trip_duration),
        corr(log_duration, log_km) ** 2, NULL) AS r2
FROM clean
