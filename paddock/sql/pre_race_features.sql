, days AS (
    SELECT raceId, min(circuitId) AS circuit, min(date) AS day FROM races GROUP BY raceId HAVING min(date) IS NOT NULL
),
entries AS (
    SELECT r.raceId AS race, r.driverId AS driver, r.constructorId AS team, r.position, r.positionOrder AS place,
           coalesce(r.points, 0) AS points, d.circuit, d.day
    FROM results r JOIN days d USING (raceId) WHERE r.driverId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.raceId, r.driverId ORDER BY r.resultId DESC) = 1
),
before AS (
    SELECT e.race, e.driver, e.day, e.circuit, p.day AS p_day, p.circuit AS p_circuit, p.position, p.place,
           row_number() OVER (PARTITION BY e.race, e.driver ORDER BY p.day DESC, p.race DESC) AS nth
    FROM entries e JOIN entries p ON p.driver = e.driver AND p.day < e.day
),
known AS (
    SELECT race, driver, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
           count(*) FILTER (WHERE p_circuit = circuit) AS circuit_starts,
           CAST(min(day - p_day) AS INTEGER) AS days_since_last, avg(place) FILTER (WHERE nth <= 5) AS recent_order
    FROM before GROUP BY race, driver
),
team_form AS (
    SELECT e.race, e.driver, avg(p.points) AS team_points
    FROM entries e JOIN entries p ON p.team = e.team AND p.day < e.day AND p.day >= e.day - 365
    GROUP BY e.race, e.driver
)
SELECT e.race AS race_id, e.driver AS driver_id, coalesce(starts, 0) AS starts, coalesce(wins, 0) AS wins,
       coalesce(circuit_starts, 0) AS circuit_starts, days_since_last, recent_order, team_points
FROM entries e LEFT JOIN known USING (race, driver) LEFT JOIN team_form USING (race, driver)
