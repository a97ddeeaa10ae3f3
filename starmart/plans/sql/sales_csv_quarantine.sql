SELECT file_name, line_no, line, reason FROM csv_classified WHERE reason IS NOT NULL
