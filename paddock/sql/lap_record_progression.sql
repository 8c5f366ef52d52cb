, days AS (
    SELECT raceId, min(circuitId) AS circuit_id, min(date) AS race_day FROM races GROUP BY raceId
),
timed AS (
    SELECT d.circuit_id, l.raceId AS race_id, l.driverId AS driver_id, l.lap, d.race_day, l.milliseconds AS lap_ms
    FROM lap_times l JOIN days d USING (raceId)
    WHERE l.milliseconds IS NOT NULL AND d.circuit_id IS NOT NULL AND d.race_day IS NOT NULL
),
records AS (
    SELECT t.*, (SELECT min(e.lap_ms) FROM timed e WHERE e.circuit_id = t.circuit_id AND e.race_day < t.race_day) AS old
    FROM timed t SEMI JOIN (SELECT circuit_id, race_day, min(lap_ms) AS lap_ms FROM timed GROUP BY ALL) b
      ON t.circuit_id = b.circuit_id AND t.race_day = b.race_day AND t.lap_ms = b.lap_ms
),
broken AS (SELECT * FROM records WHERE old IS NULL OR lap_ms < old)
SELECT circuit_id, race_id, driver_id, lap, race_day, lap_ms, old - lap_ms AS improved_ms,
       (SELECT min(n.race_day) FROM broken n WHERE n.circuit_id = b.circuit_id AND n.race_day > b.race_day) - race_day AS days_held
FROM broken b
