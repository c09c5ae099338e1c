SELECT year, usaf, max(temperature_number) AS max_temperature
FROM clean_lines
WHERE file_path IN (SELECT file_path FROM requested_files)
  AND year BETWEEN 2016 AND 2018 AND temperature_number <> -9999
GROUP BY year, usaf
