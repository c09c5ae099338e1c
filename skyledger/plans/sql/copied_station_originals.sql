WITH days AS (
    SELECT station_id, obs_date, list((observed_at, temperature) ORDER BY observed_at) AS pattern
    FROM hourly_temperatures GROUP BY station_id, obs_date
    HAVING count(*) >= 8 AND count(DISTINCT temperature) >= 4
)
SELECT station_id, original_id, count(*) AS copied_days,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM (SELECT *, min(station_id) OVER (PARTITION BY pattern) AS original_id FROM days)
WHERE station_id <> original_id
GROUP BY station_id, original_id HAVING count(*) >= 3
