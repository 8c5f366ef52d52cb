, firsts AS (
    SELECT raceId,
           arg_min_null(driverId, resultId) FILTER (WHERE positionOrder = 1) AS winner_id,
           arg_min_null(milliseconds, resultId) FILTER (WHERE positionOrder = 1) AS win_ms,
           arg_min_null(driverId, resultId) FILTER (WHERE positionOrder = 2) AS runner_up_id,
           arg_min_null(milliseconds, resultId) FILTER (WHERE positionOrder = 2) AS second_ms
    FROM results GROUP BY raceId
)
SELECT raceId AS race_id, winner_id, runner_up_id, CAST(second_ms AS BIGINT) - win_ms AS margin_ms
FROM firsts WHERE win_ms IS NOT NULL AND second_ms IS NOT NULL
