WITH months AS (
    SELECT usaf, wban, year, month, sum(temperature) / count(*) AS mean
    FROM hourly_temperatures GROUP BY ALL HAVING count(DISTINCT obs_date) >= 10
),
slopes AS (
    SELECT usaf, wban, (b.mean - a.mean) / (b.year - a.year) AS slope
    FROM months a JOIN months b USING (usaf, wban, month) WHERE a.year < b.year
),
variances AS (
    SELECT usaf, wban, sum(n * (n - 1) * (2 * n + 5) / 18) AS variance
    FROM (SELECT usaf, wban, month, count(*) AS n FROM months GROUP BY ALL) GROUP BY ALL
)
SELECT usaf, wban, count(*) AS pairs, median(slope) AS trend, sum(sign(slope))::BIGINT AS balance,
       (balance - sign(balance)) / sqrt(variance) AS z_score
FROM slopes JOIN variances USING (usaf, wban)
GROUP BY usaf, wban, variance
