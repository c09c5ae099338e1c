WITH days AS (
    SELECT *, year(obs_date)::INTEGER AS year, total >= 10 AS wet,
           sum(total) OVER (PARTITION BY usaf, wban, year(obs_date) ORDER BY obs_date
                            RANGE INTERVAL 4 DAYS PRECEDING) AS five_days,
           obs_date - row_number() OVER (PARTITION BY usaf, wban, year(obs_date), total >= 10
                                         ORDER BY obs_date)::INTEGER AS spell
    FROM daily_precipitation
),
spells AS (
    SELECT *, count(*) OVER (PARTITION BY usaf, wban, year, wet, spell) AS spell_days FROM days
)
SELECT usaf, wban, year, count(*) AS days, sum(total)::BIGINT AS total,
       count(*) FILTER (wet) AS wet_days, count(*) FILTER (total >= 100) AS heavy_days,
       avg(total) FILTER (wet) AS wet_day_intensity, max(five_days)::BIGINT AS max_five_days,
       coalesce(max(spell_days) FILTER (NOT wet), 0) AS longest_dry_spell,
       coalesce(max(spell_days) FILTER (wet), 0) AS longest_wet_spell
FROM spells GROUP BY usaf, wban, year
