, w AS (
    SELECT ra.circuitId AS circuit_id, r.driverId AS driver_id, count(DISTINCT r.raceId) AS wins
    FROM results r JOIN one_races ra ON r.raceId = ra.raceId
    WHERE r.position = 1
    GROUP BY ALL
),
held AS (
    SELECT ra.circuitId AS circuit_id, count(DISTINCT r.raceId) AS races_held
    FROM results r JOIN one_races ra ON r.raceId = ra.raceId
    GROUP BY ALL
)
SELECT w.circuit_id, c.name AS circuit_name, w.driver_id, d.name AS driver_name, w.wins, h.races_held
FROM w
LEFT JOIN held h ON h.circuit_id = w.circuit_id
LEFT JOIN one_circuits c ON c.circuitId = w.circuit_id
LEFT JOIN one_drivers d ON d.driverId = w.driver_id
WHERE w.wins = (SELECT max(x.wins) FROM w x WHERE x.circuit_id = w.circuit_id)
