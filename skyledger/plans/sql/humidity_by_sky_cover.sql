SELECT usaf, wban, sky_coverage, count(*) AS hours,
       count(*) / sum(count(*)) OVER (PARTITION BY usaf, wban) AS share,
       count(humidity) AS humidity_hours, avg(humidity) AS mean_humidity
FROM (
    SELECT *,
           CASE WHEN temperature BETWEEN -900 AND 600 AND dew BETWEEN -900 AND 600
                THEN least(100, 100 * exp(17.625e0 * dew / (2430.4e0 + dew)
                                          - 17.625e0 * temperature / (2430.4e0 + temperature)))
           END AS humidity
    FROM hourly_values WHERE sky_coverage IS NOT NULL
)
GROUP BY usaf, wban, sky_coverage
