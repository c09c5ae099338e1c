WITH
-- Every raw line cut into its twelve trimmed fields, and the pieces of its file name.
cut_lines AS (
    SELECT file_path, line_no, line,
           list_transform(
               [line[1:4], line[6:7], line[9:11], line[12:13], line[14:19], line[20:25],
                line[26:31], line[32:37], line[38:43], line[44:49], line[50:55], line[56:]],
               lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
           ) AS fields,
           split_part(string_split(file_path, '/')[-1], '-', 1) AS usaf,
           split_part(string_split(file_path, '/')[-1], '-', 2) AS wban
    FROM raw_lines
),
-- Every raw line as a reading, with the first rule it breaks.
judged_lines AS (
    SELECT file_path, line_no, line,
           times[1] AS year, times[2] AS month, times[3] AS day, times[4] AS hour,
           fields[5] AS temperature, fields[6] AS dew, fields[7] AS sea_level,
           fields[8] AS wind_direction, fields[9] AS wind_speed, fields[10] AS sky_coverage,
           fields[11] AS one_hr_prep, fields[12] AS six_hr_prep, usaf, wban,
           times[5] AS temperature_number,
           CASE WHEN usaf = '' OR wban = '' THEN 'file_name'
                WHEN length(line) < 55 THEN 'short_line'
                WHEN times[1] IS NULL THEN 'year'
                WHEN (times[2] BETWEEN 1 AND 12) IS NOT TRUE THEN 'month'
                WHEN (times[3] BETWEEN 1 AND 31) IS NOT TRUE THEN 'day'
                WHEN (times[4] BETWEEN 0 AND 23) IS NOT TRUE THEN 'hour'
           END AS reason
    FROM (
        SELECT *, list_transform(fields[1:5], lambda field:
                   TRY_CAST(regexp_extract(field, '^[+-]?[0-9]+$') AS INTEGER)) AS times
        FROM cut_lines
    )
),
clean_lines AS (SELECT * EXCLUDE (line, reason) FROM judged_lines WHERE reason IS NULL),
requested_files AS (
    SELECT DISTINCT year || '/' || station_id || '-' || year AS file_path, year, station_id
    FROM (SELECT station_id, unnest([2016, 2017, 2018]) AS year FROM station_list)
    WHERE station_id IS NOT NULL
),
-- Every stored row with its measures as a list of integers, and its time if that is a real hour.
parsed_rows AS (
    SELECT *,
           list_transform(
               [temperature, dew, sea_level, wind_direction, wind_speed, sky_coverage,
                one_hr_prep, six_hr_prep],
               lambda text: TRY_CAST(
                   regexp_extract(text, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS INTEGER)
           ) AS numbers,
           CASE WHEN year BETWEEN 1901 AND 2100 AND hour BETWEEN 0 AND 23
                THEN TRY(make_date(year, month, day)) + to_hours(hour) END AS observed_at
    FROM observations
),
-- Every stored row with its valid measures; all other measures are null.
valid_rows AS (
    SELECT year, month, day, hour,
           nullif(numbers[1], -9999) AS temperature, nullif(numbers[2], -9999) AS dew,
           nullif(numbers[3], -9999) AS sea_level, nullif(numbers[4], -9999) AS wind_direction,
           nullif(numbers[5], -9999) AS wind_speed, nullif(numbers[6], -9999) AS sky_coverage,
           nullif(numbers[7], -9999) AS one_hr_prep, nullif(numbers[8], -9999) AS six_hr_prep,
           usaf, wban, loaded_at, observed_at
    FROM parsed_rows
),
yearly_maxima AS (
    SELECT year, usaf, max(temperature) AS max_temperature
    FROM valid_rows WHERE temperature IS NOT NULL GROUP BY year, usaf
),
-- Per station and real hour, each measure's valid value that was loaded last, on ties the highest.
hourly_values AS (
    SELECT usaf, wban, usaf || '-' || wban AS station_id, observed_at,
           arg_max(temperature, (loaded_at, temperature)) AS temperature,
           arg_max(dew, (loaded_at, dew)) AS dew,
           arg_max(sea_level, (loaded_at, sea_level)) AS sea_level,
           arg_max(wind_direction, (loaded_at, wind_direction)) AS wind_direction,
           arg_max(wind_speed, (loaded_at, wind_speed)) AS wind_speed,
           arg_max(sky_coverage, (loaded_at, sky_coverage)) AS sky_coverage,
           arg_max(one_hr_prep, (loaded_at, one_hr_prep)) AS one_hr_prep,
           arg_max(six_hr_prep, (loaded_at, six_hr_prep)) AS six_hr_prep
    FROM valid_rows WHERE observed_at IS NOT NULL GROUP BY usaf, wban, observed_at
),
hourly_temperatures AS (
    SELECT usaf, wban, station_id, observed_at, observed_at::DATE AS obs_date,
           year(observed_at)::INTEGER AS year, month(observed_at)::INTEGER AS month, temperature
    FROM hourly_values WHERE temperature IS NOT NULL
),
daily_temperatures AS (
    SELECT usaf, wban, obs_date, year, month, min(temperature) AS low, max(temperature) AS high
    FROM hourly_temperatures GROUP BY ALL
),
-- Each date's total over its six-hour periods, which end at 6, 12, 18 and 24 o'clock.
daily_precipitation AS (
    SELECT usaf, wban, period_start::DATE AS obs_date, count(*) AS periods, sum(amount) AS total
    FROM (
        SELECT usaf, wban,
               time_bucket(INTERVAL 6 HOURS, observed_at - INTERVAL 1 HOUR) AS period_start,
               coalesce(max(if(six_hr_prep < 0, 0, six_hr_prep))
                            FILTER (hour(observed_at) IN (0, 6, 12, 18)),
                        sum(if(one_hr_prep < 0, 0, one_hr_prep))) AS amount
        FROM hourly_values GROUP BY usaf, wban, period_start
    )
    WHERE amount IS NOT NULL GROUP BY ALL
),
station_countries AS (
    SELECT station_id,
           nullif(upper(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '')
               AS country
    FROM stations
),
placed_stations AS (
    SELECT station_id, latitude, longitude FROM stations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
-- Pairs of stations at most a degree of latitude apart, which covers all within 111 km.
station_distances AS (
    WITH points AS (
        SELECT station_id, latitude,
               CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = 180 THEN -180 ELSE longitude END
                   AS longitude
        FROM placed_stations
    )
    SELECT a.station_id, b.station_id AS neighbour_id,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(a.latitude - b.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) AS distance_km
    FROM points a
    JOIN points b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE a.station_id <> b.station_id
),
five_nearest AS (
    SELECT station_id, neighbour_id,
           row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id)::INTEGER
               AS place,
           distance_km
    FROM station_distances WHERE distance_km <= 100 QUALIFY place <= 5
)
