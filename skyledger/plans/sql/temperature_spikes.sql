SELECT usaf, wban, observed_at, temperature,
       lag(temperature) OVER in_time AS previous_temperature,
       lead(temperature) OVER in_time AS next_temperature
FROM hourly_temperatures
WINDOW in_time AS (PARTITION BY usaf, wban ORDER BY observed_at)
QUALIFY lag(observed_at) OVER in_time >= observed_at - INTERVAL 6 HOURS
    AND lead(observed_at) OVER in_time <= observed_at + INTERVAL 6 HOURS
    AND (temperature::BIGINT - 150 > greatest(previous_temperature, next_temperature)
         OR temperature::BIGINT + 150 < least(previous_temperature, next_temperature))
