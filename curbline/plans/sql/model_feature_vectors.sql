SELECT id, holdout, trip_duration, list_concat(numbers, weekly) AS features FROM encoded
