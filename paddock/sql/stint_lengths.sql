, top AS (SELECT raceId, driverId, max(lap) AS max_lap FROM lap_times WHERE lap >= 1 GROUP BY ALL),
bounds AS (
    SELECT DISTINCT p.raceId, p.driverId, p.lap
    FROM pit_stops p JOIN top t ON t.raceId = p.raceId AND t.driverId = p.driverId
    WHERE p.lap IS NOT NULL AND p.lap >= 1 AND p.lap < t.max_lap
),
ends AS (
    SELECT raceId, driverId, lap AS last_lap FROM bounds
    UNION SELECT raceId, driverId, max_lap FROM top
),
stints AS (
    SELECT raceId, driverId, last_lap,
           row_number() OVER (PARTITION BY raceId, driverId ORDER BY last_lap) AS stint,
           coalesce(lag(last_lap) OVER (PARTITION BY raceId, driverId ORDER BY last_lap) + 1, 1) AS first_lap
    FROM ends
)
SELECT s.raceId AS race_id, s.driverId AS driver_id, CAST(s.stint AS INTEGER) AS stint,
       CAST(s.first_lap AS INTEGER) AS first_lap, CAST(s.last_lap AS INTEGER) AS last_lap,
       CAST(s.last_lap - s.first_lap + 1 AS INTEGER) AS laps,
       (SELECT avg(l.milliseconds) FROM lap_times l
         WHERE l.raceId = s.raceId AND l.driverId = s.driverId
           AND l.lap BETWEEN s.first_lap AND s.last_lap) AS mean_ms
FROM stints s
