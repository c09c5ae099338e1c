SELECT file_path, line_no,
       fields[1] AS year, fields[2] AS month, fields[3] AS day, fields[4] AS hour,
       fields[5] AS temperature, fields[6] AS dew, fields[7] AS sea_level,
       fields[8] AS wind_direction, fields[9] AS wind_speed, fields[10] AS sky_coverage,
       fields[11] AS one_hr_prep, fields[12] AS six_hr_prep, usaf, wban
FROM cut_lines
WHERE length(line) >= 55 AND usaf <> '' AND wban <> ''
