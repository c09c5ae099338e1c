WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY max_temperature DESC) AS place
    FROM yearly_maxima
)
SELECT a.*, b.max_temperature AS previous_max, b.place AS previous_place
FROM placed a LEFT JOIN placed b ON b.usaf = a.usaf AND b.year = a.year::BIGINT - 1
WHERE a.place <= 10
