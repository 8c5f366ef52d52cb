, cars AS (
    SELECT ra.year AS race_year, r.raceId, r.constructorId, r.driverId, min(r.positionOrder) AS ord
    FROM results r JOIN one_races ra ON r.raceId = ra.raceId
    WHERE r.driverId IS NOT NULL AND r.constructorId IS NOT NULL
    GROUP BY ALL
)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races, count(*) FILTER (WHERE a.ord < b.ord) AS a_ahead,
       count(*) FILTER (WHERE a.ord > b.ord) AS b_ahead
FROM cars a JOIN cars b
  ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
 AND a.race_year = b.race_year
GROUP BY ALL
