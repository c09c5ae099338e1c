WITH shares AS (
    SELECT usaf, wban, month, hour(observed_at)::INTEGER AS hour, temperature,
           count(*) OVER (same_hour ORDER BY temperature) AS up_to,
           count(*) OVER same_hour AS readings
    FROM hourly_temperatures
    WINDOW same_hour AS (PARTITION BY usaf, wban, month, hour(observed_at))
)
SELECT usaf, wban, month, hour, readings, avg(temperature) AS mean_temperature,
       stddev_samp(temperature) AS stddev_temperature,
       min(temperature) FILTER (100 * up_to >= 10 * readings) AS p10,
       min(temperature) FILTER (100 * up_to >= 50 * readings) AS p50,
       min(temperature) FILTER (100 * up_to >= 90 * readings) AS p90
FROM shares
GROUP BY usaf, wban, month, hour, readings
