SELECT * EXCLUDE (file_path, line_no, temperature_number) FROM clean_lines
