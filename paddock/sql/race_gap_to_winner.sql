, winners AS (
    SELECT raceId, arg_min_null(milliseconds, resultId) AS win_ms
    FROM results WHERE positionOrder = 1 GROUP BY raceId
)
SELECT r.raceId AS race_id, r.resultId AS result_id, r.driverId AS driver_id,
       r.positionOrder AS position_order, CAST(r.milliseconds AS BIGINT) - w.win_ms AS gap_ms
FROM results r JOIN winners w ON w.raceId = r.raceId
WHERE r.milliseconds IS NOT NULL AND w.win_ms IS NOT NULL
