SELECT format('{0}/{1}-{0}', year(observed_at), station_id) AS file_path,
       strftime(observed_at, '%Y %m %d %H') || array_to_string([
           printf('%6d', if(length(value::VARCHAR) <= 6, value, -9999))
           FOR value IN [temperature, dew, sea_level, wind_direction, wind_speed, sky_coverage,
                         one_hr_prep]
       ], '') || printf('%6d', coalesce(six_hr_prep, -9999)) AS line
FROM hourly_values
