WITH existing AS (
    SELECT file_path, count(line) AS line_count
    FROM raw_files FULL JOIN raw_lines USING (file_path)
    GROUP BY file_path
)
SELECT file_path, year, station_id,
       CASE WHEN year IS NULL THEN 'unrequested'
            WHEN line_count IS NULL THEN 'absent'
            WHEN line_count = 0 THEN 'empty'
            ELSE 'present' END AS status,
       line_count
FROM requested_files FULL JOIN existing USING (file_path)
