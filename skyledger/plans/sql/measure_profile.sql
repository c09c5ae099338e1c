SELECT year, usaf, measure,
       count(nullif(number, -9999)) AS valid_count,
       count(*) FILTER (number = -9999) AS missing_count,
       count(*) FILTER (number IS NULL) AS unreadable_count,
       min(nullif(number, -9999)) AS min_value,
       max(nullif(number, -9999)) AS max_value,
       avg(nullif(number, -9999)) AS mean_value
FROM (
    SELECT year, usaf, unnest(numbers) AS number,
           unnest(['temperature', 'dew', 'sea_level', 'wind_direction', 'wind_speed',
                   'sky_coverage', 'one_hr_prep', 'six_hr_prep']) AS measure
    FROM parsed_rows
)
GROUP BY year, usaf, measure
