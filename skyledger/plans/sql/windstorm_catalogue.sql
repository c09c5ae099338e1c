WITH RECURSIVE wind_days AS (
    SELECT station_id, observed_at::DATE AS obs_date, max(wind_speed) AS speed
    FROM hourly_values WHERE wind_speed BETWEEN 0 AND 900 GROUP BY ALL
),
thresholds AS (
    SELECT station_id, list(speed ORDER BY speed)[(98 * count(*) + 99) // 100] AS threshold
    FROM wind_days GROUP BY station_id
),
stormy AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY obs_date, station_id) AS id
    FROM wind_days JOIN thresholds USING (station_id) WHERE threshold > 0 AND speed > threshold
),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM stormy a
    JOIN (SELECT station_id, neighbour_id FROM station_distances WHERE distance_km <= 100
          UNION SELECT station_id, station_id FROM stormy) near ON near.station_id = a.station_id
    JOIN stormy b ON b.station_id = near.neighbour_id AND abs(a.obs_date - b.obs_date) <= 1
),
reached AS (
    SELECT id, id AS member FROM stormy
    UNION
    SELECT id, other FROM reached JOIN links ON one = member
)
SELECT min(obs_date) AS start_date, arg_min(station_id, id) AS first_station,
       max(obs_date) AS end_date, count(DISTINCT station_id) AS station_count,
       count(*) AS storm_days, max(speed) AS peak_speed,
       sum((speed / threshold - 1) ^ 3) AS severity
FROM stormy JOIN (SELECT id, min(member) AS storm FROM reached GROUP BY id) USING (id)
GROUP BY storm
