SELECT usaf, wban, year, month, day, hour, count(*) AS row_count,
       count(DISTINCT [temperature, dew, sea_level, wind_direction, wind_speed, sky_coverage,
                       one_hr_prep, six_hr_prep]) AS versions,
       count(DISTINCT loaded_at) AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM observations
GROUP BY usaf, wban, year, month, day, hour
HAVING count(*) > 1
