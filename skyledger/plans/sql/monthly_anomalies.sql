WITH months AS (
    SELECT usaf, wban, year, month, count(*) AS hours, avg(temperature) AS mean_temperature
    FROM hourly_temperatures GROUP BY ALL
),
normals AS (
    SELECT usaf, wban, month, avg(mean_temperature) AS normal, count(*) AS normal_years
    FROM months GROUP BY ALL
)
SELECT usaf, wban, year, month, hours, mean_temperature, normal, normal_years,
       mean_temperature - normal AS anomaly, mean_temperature - earlier AS yearly_change
FROM months
JOIN normals USING (usaf, wban, month)
LEFT JOIN (SELECT usaf, wban, year + 1 AS year, month, mean_temperature AS earlier FROM months)
    USING (usaf, wban, year, month)
