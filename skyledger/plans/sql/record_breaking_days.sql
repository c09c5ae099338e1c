SELECT a.usaf, a.wban, a.obs_date, a.high AS max_temperature, max(b.high) AS previous_record,
       first(b.obs_date ORDER BY b.high DESC, b.obs_date) AS previous_date
FROM daily_temperatures a
JOIN daily_temperatures b
    ON b.usaf = a.usaf AND b.wban = a.wban AND b.month = a.month AND b.obs_date < a.obs_date
GROUP BY a.usaf, a.wban, a.obs_date, a.high
HAVING a.high > max(b.high)
