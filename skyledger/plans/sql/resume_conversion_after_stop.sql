SELECT year, usaf, wban, count(*) AS row_count,
       max(nullif(temperature_number, -9999)) AS max_temperature
FROM clean_lines
GROUP BY year, usaf, wban
