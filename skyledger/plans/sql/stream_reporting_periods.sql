WITH hours AS (
    SELECT usaf, wban, observed_at, count(*) AS copies,
           observed_at < lag(observed_at) OVER (PARTITION BY usaf, wban ORDER BY observed_at)
                         + INTERVAL 24 HOURS AS continues
    FROM valid_rows
    WHERE observed_at IS NOT NULL
    GROUP BY usaf, wban, observed_at
),
periods AS (
    SELECT *, max(observed_at) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY usaf, wban ORDER BY observed_at) AS started_at
    FROM hours
)
SELECT usaf, wban, started_at, max(observed_at) AS ended_at, sum(copies)::BIGINT AS row_count
FROM periods
GROUP BY usaf, wban, started_at
