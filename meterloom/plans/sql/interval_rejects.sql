SELECT file_name, line_no, line, reason FROM checked_records WHERE file_name IS NOT NULL AND reason IS NOT NULL
