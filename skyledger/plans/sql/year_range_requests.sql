WITH ranges AS (
    SELECT request_id,
           TRY_CAST(regexp_extract(args[1], '^[+-]?[0-9]+$') AS INTEGER) AS first_year,
           TRY_CAST(regexp_extract(args[2], '^[+-]?[0-9]+$') AS INTEGER) AS last_year
    FROM year_requests
)
SELECT request_id,
       CASE WHEN first_year IS NULL OR last_year IS NULL THEN 'bad_argument'
            WHEN first_year > last_year THEN 'bad_range'
            WHEN year IS NULL THEN 'no_data'
            ELSE 'ok' END AS status,
       year, usaf, max_temperature
FROM ranges LEFT JOIN yearly_maxima ON year BETWEEN first_year AND last_year
