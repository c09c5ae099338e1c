SELECT year, month, day, hour, temperature, usaf, wban,
       rank() OVER (PARTITION BY year, usaf ORDER BY temperature DESC) AS temperature_rank
FROM valid_rows
WHERE temperature IS NOT NULL
