SELECT id, holdout, trip_duration,
    list_concat(numbers, monthly, weekly, [log_great_circle]) AS features
FROM encoded
