, per AS (
    SELECT ra.year AS race_year, r.constructorId AS constructor_id, count(*) AS entries,
           count(DISTINCT r.raceId) AS races, count(DISTINCT r.driverId) AS drivers,
           count(*) FILTER (WHERE r.position = 1) AS wins, coalesce(sum(r.points), 0.0) AS points
    FROM results r JOIN one_races ra ON r.raceId = ra.raceId
    GROUP BY ALL
),
shared AS (
    SELECT *, CASE WHEN sum(points) OVER (PARTITION BY race_year) <> 0
                   THEN points / sum(points) OVER (PARTITION BY race_year) END AS points_share
    FROM per
)
SELECT s.race_year, s.constructor_id, co.name AS team_name, s.entries, s.races, s.drivers,
       s.wins, s.points, s.points_share
FROM shared s LEFT JOIN one_constructors co ON s.constructor_id = co.constructorId
