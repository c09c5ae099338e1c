SELECT usaf, wban, year, count(*) AS row_count, count(DISTINCT [month, day]) AS days,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM valid_rows
WHERE usaf = '999999'
GROUP BY usaf, wban, year
