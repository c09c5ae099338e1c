WITH candidate_days AS (
    SELECT * FROM daily_temperatures WHERE strftime(obs_date, '%m-%d') <> '02-29'
    QUALIFY count(*) OVER (PARTITION BY usaf, wban, year, month) >= 20
),
distances AS (
    SELECT usaf, wban, month, d.year, count(*) FILTER (o.year = d.year) AS own, count(*) AS pool,
           abs(count(*) FILTER (o.year = d.year AND o.high <= d.high) * pool
               - count(*) FILTER (o.high <= d.high) * own)
           + abs(count(*) FILTER (o.year = d.year AND o.low <= d.low) * pool
                 - count(*) FILTER (o.low <= d.low) * own) AS scaled
    FROM candidate_days d JOIN candidate_days o USING (usaf, wban, month)
    GROUP BY usaf, wban, month, d.year, d.obs_date
),
winners AS (
    SELECT usaf, wban, month, year, sum(scaled) / (own * own * pool) AS score
    FROM distances GROUP BY usaf, wban, month, year, own, pool
    QUALIFY row_number() OVER (PARTITION BY usaf, wban, month ORDER BY score, year DESC) = 1
)
SELECT usaf, wban, month, day(observed_at)::INTEGER AS day, hour(observed_at)::INTEGER AS hour,
       year AS source_year, score, temperature, dew, sea_level, wind_direction, wind_speed,
       sky_coverage
FROM winners JOIN hourly_values USING (usaf, wban)
WHERE year(observed_at) = year AND month(observed_at) = month AND temperature IS NOT NULL
  AND strftime(observed_at, '%m-%d') <> '02-29'
