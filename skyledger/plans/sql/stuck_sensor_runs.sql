WITH marked AS (
    SELECT *, (temperature = lag(temperature) OVER in_time
               AND observed_at <= lag(observed_at) OVER in_time + INTERVAL 6 HOURS) AS continues
    FROM hourly_temperatures
    WINDOW in_time AS (PARTITION BY usaf, wban ORDER BY observed_at)
),
runs AS (
    SELECT *, max(observed_at) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY usaf, wban ORDER BY observed_at) AS started_at
    FROM marked
)
SELECT usaf, wban, started_at, max(observed_at) AS ended_at, temperature, count(*) AS readings
FROM runs
GROUP BY usaf, wban, started_at, temperature
HAVING ended_at >= started_at + INTERVAL 24 HOURS
