, career AS (
    SELECT r.driverId AS driver_id, min(ra.year) AS first_season, max(ra.year) AS last_season,
           count(DISTINCT r.raceId) AS starts,
           count(DISTINCT CASE WHEN r.position = 1 THEN r.raceId END) AS wins,
           count(DISTINCT CASE WHEN r.position BETWEEN 1 AND 3 THEN r.raceId END) AS podiums,
           sum(r.points) AS total_points, min(r.position) AS best_position
    FROM results r JOIN one_races ra ON r.raceId = ra.raceId
    GROUP BY r.driverId
)
SELECT c.driver_id, d.name AS driver_name, c.first_season, c.last_season, c.starts, c.wins,
       c.podiums, c.total_points, c.best_position
FROM career c LEFT JOIN one_drivers d ON c.driver_id = d.driverId
