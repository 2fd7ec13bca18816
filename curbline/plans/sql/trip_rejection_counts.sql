WITH outcomes AS (
    SELECT id, CASE WHEN bad_duration THEN 'duration' WHEN stationary THEN 'stationary'
        WHEN outside_box THEN 'outside_box' ELSE 'kept' END AS outcome
    FROM judged
)
SELECT outcome, count(id) AS trip_count,
    count(id) / nullif((SELECT count(*) FROM trips), 0) AS share
FROM unnest(['duration', 'stationary', 'outside_box', 'kept']) AS known(outcome)
LEFT JOIN outcomes USING (outcome)
GROUP BY outcome
