WITH all_lines AS (
    SELECT file_path, count(line) AS line_count, count(*) FILTER (length(line) < 55) AS short_lines
    FROM raw_files FULL JOIN raw_lines USING (file_path)
    GROUP BY file_path
),
ordered AS (
    SELECT file_path, temperature_number, [year, month, day, hour] AS moment,
           lag([year, month, day, hour]) OVER (PARTITION BY file_path ORDER BY line_no) AS earlier
    FROM clean_lines
)
SELECT file_path, line_count, short_lines,
       count(moment) AS clean_lines,
       count(moment) FILTER (temperature_number = -9999) AS missing_temperatures,
       count(moment) FILTER (temperature_number IS NULL) AS unreadable_temperatures,
       count(moment) - count(DISTINCT moment) AS repeated_lines,
       count(moment) FILTER (moment < earlier) AS out_of_order_lines
FROM all_lines LEFT JOIN ordered USING (file_path)
GROUP BY file_path, line_count, short_lines
