WITH taken AS (
    SELECT * EXCLUDE (file_path, line_no, temperature_number)
    FROM clean_lines
    WHERE file_path = year || '/' || usaf || '-' || wban || '-' || year
)
SELECT * FROM taken
UNION ALL
SELECT * EXCLUDE (loaded_at) FROM observations ANTI JOIN taken USING (year, usaf, wban)
