SELECT usaf, wban, year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month,
       sum(periods)::BIGINT AS periods, sum(total)::BIGINT AS total,
       count(*) FILTER (total >= 10) AS wet_days, max(total)::BIGINT AS max_day
FROM daily_precipitation
GROUP BY ALL
