SELECT holdout, count(*) AS trip_count, avg((400 + 100 * km - trip_duration) ** 2) AS mse,
    sqrt(mse) AS rmse, 1 - mse / nullif(var_pop(trip_duration), 0) AS r2,
    avg(abs(400 + 100 * km - trip_duration)) AS mae
FROM timed GROUP BY holdout
