WITH pressures AS (SELECT * FROM hourly_values WHERE sea_level BETWEEN 8600 AND 10900)
SELECT a.usaf, a.wban, a.observed_at, a.sea_level, b.sea_level - a.sea_level AS fall,
       (SELECT max(w.wind_speed) FROM hourly_values w
        WHERE w.usaf = a.usaf AND w.wban = a.wban AND w.wind_speed BETWEEN 0 AND 900
          AND w.observed_at BETWEEN a.observed_at AND a.observed_at + INTERVAL 12 HOURS
       ) AS peak_wind_speed
FROM pressures a
JOIN pressures b
    ON b.usaf = a.usaf AND b.wban = a.wban AND b.observed_at = a.observed_at - INTERVAL 24 HOURS
WHERE b.sea_level::BIGINT - a.sea_level >= 150
