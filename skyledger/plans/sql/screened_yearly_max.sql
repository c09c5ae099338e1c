WITH spaced AS (
    SELECT *, datediff('hour', lag(observed_at) OVER in_time, observed_at) AS since,
           datediff('hour', observed_at, lead(observed_at) OVER in_time) AS until
    FROM hourly_temperatures
    WINDOW in_time AS (PARTITION BY usaf, wban ORDER BY observed_at)
),
marked AS (
    SELECT *, lag(temperature) OVER in_time AS earlier, since <= 6 AS close_before,
           CASE WHEN since <= reach AND until <= reach
                THEN [lag(temperature) OVER in_time, lead(temperature) OVER in_time]
                WHEN since <= reach AND since + lag(since) OVER in_time <= 2 * reach
                THEN [lag(temperature) OVER in_time, lag(temperature, 2) OVER in_time]
                WHEN until <= reach AND until + lead(until) OVER in_time <= 2 * reach
                THEN [lead(temperature) OVER in_time, lead(temperature, 2) OVER in_time]
           END AS witnesses
    FROM (
        SELECT *, least(48, greatest(6, 2 * quantile_disc(since, 0.5) OVER (
                   PARTITION BY usaf, wban ORDER BY observed_at
                   ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING))) AS reach
        FROM spaced
    )
    WINDOW in_time AS (PARTITION BY usaf, wban ORDER BY observed_at)
),
runs AS (
    SELECT *, max(observed_at) FILTER ((close_before AND temperature = earlier) IS NOT TRUE)
                  OVER (PARTITION BY usaf, wban ORDER BY observed_at) AS started_at
    FROM marked
),
judged AS (
    SELECT *,
           CASE WHEN temperature NOT BETWEEN -900 AND 600 THEN 'implausible'
                WHEN temperature::BIGINT - 150 > list_max(witnesses)
                     OR temperature::BIGINT + 150 < list_min(witnesses) THEN 'spike'
                WHEN max(observed_at) OVER (PARTITION BY usaf, wban, started_at)
                     >= started_at + INTERVAL 24 HOURS THEN 'stuck'
           END AS fault
    FROM runs
)
SELECT usaf, wban, year, count(*) AS hours,
       count(*) FILTER (fault = 'implausible') AS implausible_hours,
       count(*) FILTER (fault = 'spike') AS spike_hours,
       count(*) FILTER (fault = 'stuck') AS stuck_hours,
       max(temperature) AS unscreened_max,
       max(temperature) FILTER (fault IS NULL) AS max_temperature,
       first(observed_at ORDER BY temperature DESC, observed_at) FILTER (fault IS NULL) AS max_at
FROM judged
GROUP BY usaf, wban, year
