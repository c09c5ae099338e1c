SELECT year, usaf, max(temperature) AS max_temperature, count(*) AS readings,
       max(temperature) FILTER (loaded_at < TIMESTAMP '2018-07-01') AS previous_max
FROM valid_rows
WHERE temperature IS NOT NULL
GROUP BY year, usaf
