SELECT * EXCLUDE (temperature_number)
FROM clean_lines
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) <= 5
