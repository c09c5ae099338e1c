SELECT year, month, day, hour, temperature, wban, usaf
FROM valid_rows
WHERE temperature IS NOT NULL
