SELECT * EXCLUDE (file_path, line_no, temperature_number)
FROM clean_lines
WHERE file_path IN (SELECT file_path FROM requested_files)
