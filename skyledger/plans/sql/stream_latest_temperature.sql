SELECT usaf, wban, observed_at, temperature, loaded_at
FROM valid_rows
WHERE temperature IS NOT NULL AND observed_at <= loaded_at
QUALIFY row_number() OVER (
    PARTITION BY usaf, wban ORDER BY observed_at DESC, loaded_at DESC, temperature DESC) = 1
