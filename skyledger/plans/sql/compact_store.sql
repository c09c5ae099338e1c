SELECT *, count(*) OVER (PARTITION BY usaf, wban, year, month, day, hour) AS copies
FROM observations
QUALIFY row_number() OVER (
    PARTITION BY usaf, wban, year, month, day, hour
    ORDER BY loaded_at DESC, temperature DESC NULLS LAST, dew DESC NULLS LAST,
             sea_level DESC NULLS LAST, wind_direction DESC NULLS LAST,
             wind_speed DESC NULLS LAST, sky_coverage DESC NULLS LAST,
             one_hr_prep DESC NULLS LAST, six_hr_prep DESC NULLS LAST) = 1
