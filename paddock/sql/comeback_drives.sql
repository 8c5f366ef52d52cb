, placed AS (
    SELECT raceId, driverId, lap, TRY_CAST(trim(position) AS INTEGER) AS pos
    FROM lap_times WHERE regexp_full_match(trim(position), '[0-9]+')
),
stopped AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops WHERE lap IS NOT NULL),
lost AS (
    SELECT s.raceId, s.driverId, s.lap, b.pos AS before, min(p.lap) AS lost_lap
    FROM stopped s
    JOIN placed b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap - 1
    JOIN placed p ON p.raceId = s.raceId AND p.driverId = s.driverId AND p.lap IN (s.lap, s.lap + 1) AND p.pos > b.pos
    GROUP BY ALL
),
regained AS (
    SELECT l.*, min(p.lap) AS back
    FROM lost l JOIN placed p ON p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap > l.lost_lap AND p.pos <= l.before
    GROUP BY ALL
)
SELECT r.raceId AS race_id, r.driverId AS driver_id, r.lap AS stop_lap, r.back AS regained_lap,
       r.before AS position_before, max(p.pos) - r.before AS places_lost
FROM regained r JOIN placed p ON p.raceId = r.raceId AND p.driverId = r.driverId AND p.lap BETWEEN r.lost_lap AND r.back
WHERE r.back <= r.lap + 10
  AND NOT EXISTS (
      SELECT 1 FROM stopped s
      WHERE s.raceId = r.raceId AND s.driverId = r.driverId AND s.lap BETWEEN r.lap + 1 AND r.back
  )
GROUP BY r.raceId, r.driverId, r.lap, r.back, r.before
