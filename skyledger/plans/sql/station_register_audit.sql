WITH reporting AS (
    SELECT usaf || '-' || wban AS station_id, count(*) AS row_count FROM observations GROUP BY ALL
),
listed AS (SELECT station_id FROM station_list WHERE station_id IS NOT NULL),
registered AS (SELECT station_id FROM stations),
findings AS (
    SELECT *, 'unregistered' AS finding
    FROM (SELECT station_id FROM reporting UNION FROM listed EXCEPT FROM registered)
    UNION ALL
    SELECT *, 'unlisted' FROM (SELECT station_id FROM reporting EXCEPT FROM listed)
    UNION ALL
    SELECT *, 'silent'
    FROM (FROM registered UNION FROM listed EXCEPT SELECT station_id FROM reporting)
    UNION ALL
    SELECT *, 'no_position' FROM (FROM registered EXCEPT SELECT station_id FROM placed_stations)
    UNION ALL
    SELECT station_id, 'no_country' FROM station_countries WHERE country IS NULL
    UNION ALL
    SELECT station_id, 'no_elevation' FROM stations
    WHERE elevation IS NULL OR isnan(elevation) OR elevation = -999.9
)
SELECT station_id, finding, coalesce(row_count, 0) AS row_count
FROM findings LEFT JOIN reporting USING (station_id)
