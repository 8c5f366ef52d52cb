SELECT DISTINCT r.raceId AS race_id, r.driverId AS driver_id, ra.year AS race_year
FROM results r
JOIN qualifying q ON q.raceId = r.raceId AND q.driverId = r.driverId AND q.position = 1
LEFT JOIN one_races ra ON ra.raceId = r.raceId
WHERE r.position = 1 AND r.rank = 1
