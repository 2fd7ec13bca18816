WITH files AS (SELECT file_name, count(*) AS lines FROM trip_lines GROUP BY file_name)
SELECT file_name, lines - count(raw_line) AS skipped_lines, count(reason) AS rejected_lines,
    count(raw_line) - count(reason) AS loaded_trips,
    count(*) FILTER (
        reason IS NULL AND integers[11] BETWEEN 180 AND 21600
        AND coordinates[6:7] <> coordinates[8:9]
        AND coordinates[6] BETWEEN -74.03 AND -73.75 AND coordinates[7] BETWEEN 40.63 AND 40.85
        AND coordinates[8] BETWEEN -74.03 AND -73.75 AND coordinates[9] BETWEEN 40.63 AND 40.85
    ) AS clean_trips
FROM files LEFT JOIN trip_records USING (file_name) GROUP BY file_name, lines
