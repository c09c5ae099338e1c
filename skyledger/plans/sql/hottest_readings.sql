SELECT * EXCLUDE (loaded_at, numbers, observed_at) REPLACE (numbers[1] AS temperature)
FROM parsed_rows
WHERE numbers[1] <> -9999
QUALIFY rank() OVER (PARTITION BY year, usaf ORDER BY numbers[1] DESC) = 1
