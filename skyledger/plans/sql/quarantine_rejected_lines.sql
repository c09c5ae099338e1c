SELECT file_path, line_no, reason, line FROM judged_lines WHERE reason IS NOT NULL
