-- Brute force: per lap, sum the driver's laps up to it, and compare with the others on that lap.
, timed AS (
    SELECT a.raceId, a.driverId, a.lap, CAST(sum(b.milliseconds) AS BIGINT) AS elapsed
    FROM lap_times a
    JOIN lap_times b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap BETWEEN 1 AND a.lap
    WHERE a.lap >= 1
    GROUP BY ALL
    HAVING count(b.milliseconds) = a.lap
)
SELECT t.raceId AS race_id, t.driverId AS driver_id, t.lap, t.elapsed AS elapsed_ms,
       CAST(1 + count(*) FILTER (WHERE o.elapsed < t.elapsed) AS INTEGER) AS place,
       t.elapsed - min(o.elapsed) AS gap_ms,
       t.elapsed - max(o.elapsed) FILTER (WHERE o.elapsed < t.elapsed) AS interval_ms
FROM timed t JOIN timed o ON o.raceId = t.raceId AND o.lap = t.lap
GROUP BY t.raceId, t.driverId, t.lap, t.elapsed
