WITH loads AS (
    SELECT *, [temperature, dew, sea_level, wind_direction, wind_speed, sky_coverage,
               one_hr_prep, six_hr_prep] AS reading
    FROM observations
    QUALIFY row_number() OVER (
        PARTITION BY usaf, wban, year, month, day, hour, loaded_at
        ORDER BY temperature DESC NULLS LAST, dew DESC NULLS LAST, sea_level DESC NULLS LAST,
                 wind_direction DESC NULLS LAST, wind_speed DESC NULLS LAST,
                 sky_coverage DESC NULLS LAST, one_hr_prep DESC NULLS LAST,
                 six_hr_prep DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM loads
    QUALIFY reading IS DISTINCT FROM lag(reading) OVER (
        PARTITION BY usaf, wban, year, month, day, hour ORDER BY loaded_at)
)
SELECT usaf, wban, year, month, day, hour, row_number() OVER by_load::INTEGER AS version,
       temperature, dew, sea_level, wind_direction, wind_speed, sky_coverage, one_hr_prep,
       six_hr_prep, loaded_at AS valid_from, lead(loaded_at) OVER by_load AS valid_to
FROM changes
WINDOW by_load AS (PARTITION BY usaf, wban, year, month, day, hour ORDER BY loaded_at)
