SELECT year, usaf, max(temperature) AS max_temperature, count(*) AS readings
FROM valid_rows
WHERE temperature IS NOT NULL
GROUP BY year, usaf
