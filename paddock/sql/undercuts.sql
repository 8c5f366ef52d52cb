, placed AS (
    SELECT raceId, driverId, lap, TRY_CAST(trim(position) AS INTEGER) AS pos
    FROM lap_times WHERE regexp_full_match(trim(position), '[0-9]+')
),
stopped AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops WHERE lap IS NOT NULL)
SELECT a.raceId AS race_id, a.driverId AS driver_id, b.driverId AS rival_id, a.lap AS stop_lap,
       b.lap AS rival_stop_lap, a2.pos AS position
FROM stopped a
JOIN stopped b ON b.raceId = a.raceId AND b.driverId <> a.driverId AND b.lap BETWEEN a.lap + 1 AND a.lap + 3
JOIN placed a1 ON a1.raceId = a.raceId AND a1.driverId = a.driverId AND a1.lap = a.lap - 1
JOIN placed b1 ON b1.raceId = a.raceId AND b1.driverId = b.driverId AND b1.lap = a.lap - 1
JOIN placed a2 ON a2.raceId = a.raceId AND a2.driverId = a.driverId AND a2.lap = b.lap + 1
JOIN placed b2 ON b2.raceId = a.raceId AND b2.driverId = b.driverId AND b2.lap = b.lap + 1
WHERE b1.pos < a1.pos AND b2.pos > a2.pos
  AND NOT EXISTS (
      SELECT 1 FROM stopped s
      WHERE s.raceId = a.raceId AND s.lap BETWEEN a.lap AND b.lap + 1
        AND ((s.driverId = a.driverId AND s.lap <> a.lap) OR (s.driverId = b.driverId AND s.lap <> b.lap))
  )
