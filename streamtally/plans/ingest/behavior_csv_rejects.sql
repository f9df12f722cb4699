SELECT seq, file_name, line, reason FROM csv_lines WHERE reason IS NOT NULL
