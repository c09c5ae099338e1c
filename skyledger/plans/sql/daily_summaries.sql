SELECT usaf, wban, observed_at::DATE AS obs_date, count(temperature) AS temperature_hours,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature, avg(dew) AS mean_dew,
       avg(sea_level) AS mean_sea_level, max(wind_speed) AS max_wind_speed
FROM hourly_values
WHERE coalesce(temperature, dew, sea_level, wind_speed) IS NOT NULL
GROUP BY usaf, wban, obs_date
