WITH arrivals AS (
    SELECT usaf, wban, observed_at, min(loaded_at) AS arrived_at
    FROM valid_rows
    GROUP BY usaf, wban, observed_at
    HAVING arrived_at >= observed_at
),
judged AS (
    SELECT arrived_at, date_sub('hour', observed_at, arrived_at) AS delay,
           arrived_at > min(arrived_at) OVER (PARTITION BY usaf, wban ORDER BY observed_at DESC)
               AS late
    FROM arrivals
)
SELECT arrived_at AS loaded_at, count(*) AS new_hours, count(*) FILTER (late) AS late_hours,
       avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM judged
GROUP BY arrived_at
