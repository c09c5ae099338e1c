SELECT usaf, wban, observed_at, temperature,
       count(*) OVER past_day AS readings_24h, avg(temperature) OVER past_day AS mean_24h,
       min(temperature) OVER past_day AS min_24h, max(temperature) OVER past_day AS max_24h
FROM hourly_temperatures
WINDOW past_day AS (PARTITION BY usaf, wban ORDER BY observed_at
                    RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
