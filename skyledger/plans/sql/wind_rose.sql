SELECT *, hours / sum(hours) OVER (PARTITION BY usaf, wban) AS share
FROM (
    SELECT usaf, wban,
           CASE WHEN wind_speed = 0 THEN -1 ELSE (wind_direction + 15) // 30 % 12 END AS sector,
           CASE WHEN wind_speed = 0 THEN 0 WHEN wind_speed < 30 THEN 1 WHEN wind_speed < 60 THEN 2
                WHEN wind_speed < 100 THEN 3 ELSE 4 END AS speed_class,
           count(*) AS hours
    FROM hourly_values
    WHERE wind_speed = 0 OR (wind_speed BETWEEN 1 AND 900 AND wind_direction BETWEEN 1 AND 360)
    GROUP BY ALL
)
