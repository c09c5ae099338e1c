SELECT year, count(usaf) > 0 AS present, count(usaf) AS row_count,
       count(DISTINCT usaf) AS usaf_count,
       count(DISTINCT [usaf, wban]) FILTER (usaf IS NOT NULL) AS station_count
FROM (SELECT range::INTEGER AS year FROM range(2013, 2021))
LEFT JOIN observations USING (year)
GROUP BY year
