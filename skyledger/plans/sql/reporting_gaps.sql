WITH gaps AS (
    SELECT usaf, wban, observed_at AS last_before,
           lead(observed_at) OVER (PARTITION BY usaf, wban ORDER BY observed_at) AS first_after
    FROM hourly_temperatures
    QUALIFY first_after > last_before + INTERVAL 24 HOURS
)
SELECT g.usaf, g.wban, last_before, first_after,
       date_sub('hour', last_before, first_after) - 1 AS missing_hours,
       count(h.observed_at) AS reported_hours
FROM gaps g
LEFT JOIN hourly_values h
    ON h.usaf = g.usaf AND h.wban = g.wban
   AND h.observed_at > last_before AND h.observed_at < first_after
GROUP BY g.usaf, g.wban, last_before, first_after
