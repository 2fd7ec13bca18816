SELECT file_name, raw_line, reason FROM trip_records WHERE reason IS NOT NULL
