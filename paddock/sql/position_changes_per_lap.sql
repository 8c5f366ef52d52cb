, laps AS (
    SELECT raceId, driverId, lap,
           CASE WHEN regexp_full_match(trim(position), '[0-9]{1,9}') THEN CAST(trim(position) AS INTEGER) END AS pos
    FROM lap_times
),
steps AS (
    SELECT a.raceId, a.driverId, b.pos AS prev_pos, a.pos
    FROM laps a JOIN laps b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap - 1
    WHERE a.pos IS NOT NULL AND b.pos IS NOT NULL
),
counted AS (
    SELECT raceId, driverId, count(*) FILTER (WHERE pos < prev_pos) AS gains,
           CAST(coalesce(sum(prev_pos - pos) FILTER (WHERE pos < prev_pos), 0) AS BIGINT) AS places_gained,
           count(*) FILTER (WHERE pos > prev_pos) AS losses,
           CAST(coalesce(sum(pos - prev_pos) FILTER (WHERE pos > prev_pos), 0) AS BIGINT) AS places_lost
    FROM steps GROUP BY ALL
)
SELECT k.raceId AS race_id, k.driverId AS driver_id, coalesce(c.gains, 0) AS gains,
       coalesce(c.places_gained, 0) AS places_gained, coalesce(c.losses, 0) AS losses,
       coalesce(c.places_lost, 0) AS places_lost
FROM (SELECT raceId, driverId FROM laps GROUP BY ALL HAVING count(*) >= 2) k
LEFT JOIN counted c ON c.raceId = k.raceId AND c.driverId IS NOT DISTINCT FROM k.driverId
