SELECT file_name, len(string_split(raw_line, ','))::INT AS field_count,
    string_split(raw_line, ',') AS fields
FROM trip_lines ANTI JOIN (SELECT * FROM trip_lines WHERE line_no = 1) USING (file_name, raw_line)
