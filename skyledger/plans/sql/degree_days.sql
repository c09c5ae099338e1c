SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM (
    SELECT usaf, wban, year, month, count(*) AS days,
           sum(greatest(180 - (low::DOUBLE + high) / 2, 0)) AS heating,
           sum(greatest((low::DOUBLE + high) / 2 - 180, 0)) AS cooling
    FROM daily_temperatures
    GROUP BY usaf, wban, year, month
)
WINDOW so_far AS (PARTITION BY usaf, wban, year ORDER BY month)
