WITH days AS (
    SELECT station_id, obs_date,
           string_agg(hour(observed_at) || '=' || temperature, ' ' ORDER BY observed_at) AS readings
    FROM hourly_temperatures
    GROUP BY station_id, obs_date
    HAVING count(*) >= 8 AND count(DISTINCT temperature) >= 4
)
SELECT a.station_id AS station_a, b.station_id AS station_b, count(*) AS shared_days,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM days a JOIN days b USING (obs_date, readings)
WHERE a.station_id < b.station_id
GROUP BY a.station_id, b.station_id
HAVING count(*) >= 3
