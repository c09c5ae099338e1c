WITH RECURSIVE reached AS (
    SELECT station_id, station_id AS member FROM stations
    UNION
    SELECT reached.station_id, link.neighbour_id
    FROM reached JOIN station_distances link ON link.station_id = reached.member
    WHERE link.distance_km <= 30
)
SELECT station_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY station_id
