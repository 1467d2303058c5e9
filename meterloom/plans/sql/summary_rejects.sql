SELECT file_name, line_no, line, reason FROM checked_summary_lines WHERE reason IS NOT NULL
