SELECT * EXCLUDE (loaded_at, observed_at) FROM valid_rows
