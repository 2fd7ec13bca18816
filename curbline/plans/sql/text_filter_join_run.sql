WITH body AS (
    SELECT is_trip, string_split(raw_line, ',') AS f
    FROM (
        SELECT true AS is_trip, file_name, line_no, raw_line FROM trip_lines
        UNION ALL
        SELECT false, '', line_no, raw_line FROM weather_lines
    )
    QUALIFY raw_line <> first(raw_line) OVER (PARTITION BY is_trip, file_name ORDER BY line_no)
),
typed AS (
    SELECT *, [
            CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN f
        ] AS n
    FROM body
),
kept AS (
    SELECT f[1] AS id, n[11] AS trip_duration,
        strftime(try_strptime(regexp_extract(f[3], '^\d{4}-\d\d-\d\d \d\d'), '%Y-%m-%d %H'),
            '%-m/%-d/%Y %-H:00') AS pickup_hour
    FROM typed
    WHERE is_trip AND n[11] BETWEEN 180 AND 21600 AND (n[6] <> n[8] OR n[7] <> n[9])
        AND n[6] BETWEEN -74.03 AND -73.75 AND n[7] BETWEEN 40.63 AND 40.85
        AND n[8] BETWEEN -74.03 AND -73.75 AND n[9] BETWEEN 40.63 AND 40.85
)
SELECT id, pickup_hour, trip_duration, n[2] AS temperature, n[6] AS pressure, n[12] AS precipitation
FROM kept LEFT JOIN (SELECT * FROM typed WHERE NOT is_trip) ON f[1] = pickup_hour
WHERE pickup_hour IS NOT NULL
