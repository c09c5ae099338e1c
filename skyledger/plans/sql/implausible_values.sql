SELECT usaf, wban, year, month, day, hour, test[1] AS failed_check, test[2] AS bad_value
FROM (
    SELECT *, unnest([
        ('temperature', temperature, temperature NOT BETWEEN -900 AND 600),
        ('dew', dew, dew NOT BETWEEN -900 AND 600),
        ('sea_level', sea_level, sea_level NOT BETWEEN 8600 AND 10900),
        ('wind_direction', wind_direction, wind_direction NOT BETWEEN 0 AND 360),
        ('wind_speed', wind_speed, wind_speed NOT BETWEEN 0 AND 900),
        ('sky_coverage', sky_coverage, sky_coverage NOT BETWEEN 0 AND 19),
        ('one_hr_prep', one_hr_prep, one_hr_prep NOT BETWEEN -1 AND 9000),
        ('six_hr_prep', six_hr_prep, six_hr_prep NOT BETWEEN -1 AND 9000),
        ('dew_above_temperature', dew, dew > temperature),
        ('time', NULL, observed_at IS NULL)
    ]) AS test
    FROM valid_rows
)
WHERE test[3]
