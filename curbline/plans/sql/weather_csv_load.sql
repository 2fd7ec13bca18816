SELECT line_no, nullif(fields[1], '') AS obs_hour,
    CASE WHEN regexp_full_match(f[1], '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(f[1], '%m/%d/%Y %H:%M') END AS obs_time,
    decimals[2] AS temperature, decimals[6] AS pressure, decimals[11] AS precipitation
FROM weather_lines JOIN csv_records USING (raw_line)
WHERE raw_line <> (SELECT arg_min(raw_line, line_no) FROM weather_lines)
    AND trim(raw_line, ' ') <> ''
