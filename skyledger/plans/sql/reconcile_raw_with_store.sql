WITH both_sides AS (
    SELECT * EXCLUDE (file_path, line_no, temperature_number), true AS delivered FROM clean_lines
    UNION ALL
    SELECT * EXCLUDE (loaded_at), false FROM observations
),
hours AS (
    SELECT year, usaf, wban,
           list_sort(list(DISTINCT measures) FILTER (delivered)) AS in_raw,
           list_sort(list(DISTINCT measures) FILTER (NOT delivered)) AS in_store
    FROM (
        SELECT *, [temperature, dew, sea_level, wind_direction, wind_speed, sky_coverage,
                   one_hr_prep, six_hr_prep] AS measures
        FROM both_sides
    )
    GROUP BY year, usaf, wban, month, day, hour
)
SELECT year, usaf, wban,
       count(*) FILTER (in_store IS NULL) AS only_raw,
       count(*) FILTER (in_raw IS NULL) AS only_store,
       count(*) FILTER (in_raw IS NOT DISTINCT FROM in_store) AS same,
       count(*) FILTER (in_raw IS NOT NULL AND in_store IS NOT NULL
                        AND in_raw IS DISTINCT FROM in_store) AS different
FROM hours
GROUP BY year, usaf, wban
