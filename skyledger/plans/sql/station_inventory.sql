SELECT usaf, wban, year,
       count(*) FILTER (month = 1) AS m01, count(*) FILTER (month = 2) AS m02,
       count(*) FILTER (month = 3) AS m03, count(*) FILTER (month = 4) AS m04,
       count(*) FILTER (month = 5) AS m05, count(*) FILTER (month = 6) AS m06,
       count(*) FILTER (month = 7) AS m07, count(*) FILTER (month = 8) AS m08,
       count(*) FILTER (month = 9) AS m09, count(*) FILTER (month = 10) AS m10,
       count(*) FILTER (month = 11) AS m11, count(*) FILTER (month = 12) AS m12,
       count(*) AS hours,
       count(*) / if(year % 4 = 0 AND year <> 2100, 8784, 8760) AS completeness
FROM (
    SELECT DISTINCT usaf, wban, year, month, observed_at
    FROM valid_rows WHERE observed_at IS NOT NULL
)
GROUP BY usaf, wban, year
