SELECT l.raceId AS race_id, l.driverId AS driver_id, count(*) AS laps_used,
       avg(l.milliseconds) AS mean_ms, stddev_samp(l.milliseconds) AS stddev_ms,
       min(l.milliseconds) AS best_ms
FROM lap_times l
WHERE l.milliseconds IS NOT NULL AND l.lap <> 1
  AND NOT EXISTS (
      SELECT 1 FROM pit_stops p
      WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND (l.lap = p.lap OR l.lap = p.lap + 1)
  )
GROUP BY ALL
