WITH thresholds AS (
    SELECT usaf, wban, min(high) AS threshold
    FROM (
        SELECT * FROM daily_temperatures
        QUALIFY 10 * count(*) OVER (PARTITION BY usaf, wban ORDER BY high)
                >= 9 * count(*) OVER (PARTITION BY usaf, wban)
    )
    GROUP BY usaf, wban
),
hot AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY usaf, wban ORDER BY obs_date)::INTEGER
                  AS spell
    FROM daily_temperatures JOIN thresholds USING (usaf, wban)
    WHERE high > threshold
)
SELECT usaf, wban, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS days,
       threshold, max(high) AS peak_temperature
FROM hot
GROUP BY usaf, wban, threshold, spell
HAVING count(*) >= 3
