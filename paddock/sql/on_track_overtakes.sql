, placed AS (
    SELECT raceId, driverId, lap, TRY_CAST(trim(position) AS INTEGER) AS pos
    FROM lap_times WHERE regexp_full_match(trim(position), '[0-9]+')
),
steps AS (
    SELECT n.raceId, n.driverId, n.lap, n.pos, b.pos AS before
    FROM placed n JOIN placed b ON b.raceId = n.raceId AND b.driverId = n.driverId AND b.lap = n.lap - 1
    WHERE n.raceId IN (SELECT raceId FROM pit_stops)
      AND NOT EXISTS (SELECT 1 FROM pit_stops p WHERE p.raceId = n.raceId AND p.driverId = n.driverId
                      AND p.lap IN (n.lap - 1, n.lap))
)
SELECT a.raceId AS race_id, a.lap, a.driverId AS driver_id, b.driverId AS overtaken_id, a.pos AS position
FROM steps a JOIN steps b ON b.raceId = a.raceId AND b.lap = a.lap
WHERE a.before > b.before AND a.pos < b.pos
