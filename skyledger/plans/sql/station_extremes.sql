SELECT usaf, wban, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS hours,
       max(temperature) AS max_temperature,
       first(observed_at ORDER BY temperature DESC, observed_at) AS max_at,
       min(temperature) AS min_temperature,
       first(observed_at ORDER BY temperature, observed_at) AS min_at
FROM hourly_temperatures
GROUP BY usaf, wban
