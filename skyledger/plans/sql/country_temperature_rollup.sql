SELECT CASE grouping(country, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country, year, month, count(DISTINCT [usaf, wban]) AS station_count, count(*) AS hours,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM (
    SELECT * REPLACE (coalesce(country, 'unknown') AS country)
    FROM hourly_temperatures LEFT JOIN station_countries USING (station_id)
)
GROUP BY ROLLUP (country, year, month)
HAVING count(*) > 0
