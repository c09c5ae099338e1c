SELECT usaf, wban, observed_at::DATE AS obs_date, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM valid_rows
WHERE temperature IS NOT NULL AND loaded_at < observed_at::DATE + INTERVAL 14 DAYS
GROUP BY usaf, wban, obs_date
