WITH steps AS (
    SELECT *, date_diff('hour',
                  lag(observed_at) OVER (PARTITION BY usaf, wban, year ORDER BY observed_at),
                  observed_at) AS step
    FROM (SELECT DISTINCT usaf, wban, year, observed_at FROM valid_rows)
    WHERE observed_at IS NOT NULL
),
usual AS (
    SELECT usaf, wban, year, step::INTEGER AS interval_hours
    FROM steps WHERE step IS NOT NULL GROUP BY usaf, wban, year, step
    QUALIFY row_number() OVER (PARTITION BY usaf, wban, year ORDER BY count(*) DESC, step) = 1
)
SELECT usaf, wban, year, interval_hours, min(observed_at) AS first_at, max(observed_at) AS last_at,
       count(*) AS reports, sum((step - 1) // interval_hours)::BIGINT AS missed_reports,
       reports / (reports + missed_reports) AS reliability
FROM steps JOIN usual USING (usaf, wban, year)
GROUP BY usaf, wban, year, interval_hours
