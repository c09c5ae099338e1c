WITH frost_free AS (
    SELECT usaf, wban, year,
           obs_date - row_number() OVER (PARTITION BY usaf, wban ORDER BY obs_date)::INTEGER AS spell
    FROM daily_temperatures WHERE low >= 0
),
longest AS (
    SELECT usaf, wban, year, max(days) AS longest
    FROM (SELECT *, count(*) AS days FROM frost_free GROUP BY ALL)
    GROUP BY ALL
)
SELECT usaf, wban, year, count(*) AS days,
       count(*) FILTER (low < 0) AS frost_days, count(*) FILTER (high < 0) AS ice_days,
       count(*) FILTER (high > 250) AS summer_days, count(*) FILTER (low > 200) AS tropical_nights,
       avg(high::BIGINT - low) AS mean_daily_range,
       coalesce(max(longest), 0) AS longest_frost_free
FROM daily_temperatures LEFT JOIN longest USING (usaf, wban, year)
GROUP BY usaf, wban, year
