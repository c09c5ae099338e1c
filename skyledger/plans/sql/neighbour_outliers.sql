SELECT own.usaf, own.wban, own.observed_at, own.temperature, count(*) AS neighbours,
       median(theirs.temperature::DOUBLE) AS neighbour_median
FROM hourly_temperatures own
JOIN five_nearest n ON n.station_id = own.station_id
JOIN hourly_temperatures theirs
    ON theirs.station_id = n.neighbour_id AND theirs.observed_at = own.observed_at
GROUP BY own.usaf, own.wban, own.observed_at, own.temperature
HAVING neighbours >= 2 AND abs(own.temperature - neighbour_median) > 150
