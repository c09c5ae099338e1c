SELECT least(floor(latitude / 5) * 5, 85)::INTEGER AS cell_latitude,
       if(longitude = 180, -180, floor(longitude / 5) * 5)::INTEGER AS cell_longitude,
       year, month, count(*) AS station_count,
       avg(mean) AS mean_temperature, max(high) AS max_temperature
FROM (
    SELECT usaf, wban, station_id, year, month, avg(temperature) AS mean, max(temperature) AS high
    FROM hourly_temperatures GROUP BY ALL
)
JOIN placed_stations USING (station_id)
GROUP BY cell_latitude, cell_longitude, year, month
