WITH segments AS (
    SELECT usaf, wban, observed_at, temperature::DOUBLE AS temperature,
           lead(temperature) OVER in_time AS later,
           date_sub('hour', observed_at, lead(observed_at) OVER in_time) AS hours
    FROM hourly_temperatures
    WINDOW in_time AS (PARTITION BY usaf, wban ORDER BY observed_at)
)
SELECT usaf, wban, observed_at, temperature, false AS filled FROM segments
UNION ALL
SELECT usaf, wban, observed_at + to_hours(step),
       temperature + (later - temperature) * step / hours, true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM segments WHERE hours BETWEEN 2 AND 6)
