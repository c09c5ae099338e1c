SELECT year, usaf, month, count(*) AS row_count, count(temperature) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM valid_rows
GROUP BY year, usaf, month
