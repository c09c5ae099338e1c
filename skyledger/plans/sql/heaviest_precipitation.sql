WITH reports AS (
    SELECT usaf, wban, observed_at, greatest(one_hr_prep, 0) AS amount,
           unnest([1, 6, 24]) AS duration_hours
    FROM hourly_values WHERE one_hr_prep IS NOT NULL
),
windows AS (
    SELECT usaf, wban, year(observed_at)::INTEGER AS year, duration_hours,
           sum(amount) OVER (
               PARTITION BY usaf, wban, duration_hours ORDER BY observed_at
               RANGE BETWEEN to_hours(duration_hours - 1) PRECEDING AND CURRENT ROW
           )::BIGINT AS amount,
           observed_at AS ended_at
    FROM reports
)
SELECT * FROM windows
QUALIFY row_number() OVER (
    PARTITION BY usaf, wban, year, duration_hours ORDER BY amount DESC, ended_at) = 1
