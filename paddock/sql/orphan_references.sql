, r AS (SELECT resultId, raceId, driverId, constructorId, file_date FROM results),
flags AS (
    SELECT r.*,
           NOT EXISTS (SELECT 1 FROM races x WHERE x.raceId = r.raceId) AS no_race,
           EXISTS (SELECT 1 FROM races x WHERE x.raceId = r.raceId)
             AND NOT EXISTS (SELECT 1 FROM races x JOIN circuits c ON c.circuitId = x.circuitId
                             WHERE x.raceId = r.raceId) AS no_circuit,
           NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = r.driverId) AS no_driver,
           NOT EXISTS (SELECT 1 FROM constructors c WHERE c.constructorId = r.constructorId) AS no_team
    FROM r
)
SELECT resultId AS result_id, raceId AS race_id, 'race' AS missing, file_date FROM flags WHERE no_race
UNION ALL SELECT resultId, raceId, 'circuit', file_date FROM flags WHERE no_circuit
UNION ALL SELECT resultId, raceId, 'driver', file_date FROM flags WHERE no_driver
UNION ALL SELECT resultId, raceId, 'constructor', file_date FROM flags WHERE no_team
