SELECT year, usaf, loaded_at, max(temperature) AS new_max,
       max(max(temperature)) OVER (
           PARTITION BY year, usaf ORDER BY loaded_at
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
FROM valid_rows
WHERE temperature IS NOT NULL
GROUP BY year, usaf, loaded_at
QUALIFY new_max > previous_max
