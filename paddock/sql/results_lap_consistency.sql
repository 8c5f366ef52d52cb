, per AS (
    SELECT raceId, driverId, count(DISTINCT lap) AS recorded_laps, max(lap) AS max_lap
    FROM lap_times GROUP BY ALL
),
checked AS (
    SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id,
           CASE WHEN regexp_full_match(trim(r.laps), '[0-9]{1,9}') THEN CAST(trim(r.laps) AS INTEGER) END AS result_laps,
           coalesce(p.recorded_laps, 0) AS recorded_laps, p.max_lap
    FROM results r
    LEFT JOIN per p ON p.raceId = r.raceId AND p.driverId = r.driverId
    WHERE r.raceId IN (SELECT raceId FROM lap_times)
)
SELECT result_id, race_id, driver_id, result_laps, CAST(recorded_laps AS BIGINT) AS recorded_laps, max_lap,
       CASE WHEN result_laps IS NULL THEN 'unreadable'
            WHEN recorded_laps < result_laps THEN 'missing_laps'
            WHEN recorded_laps > result_laps THEN 'extra_laps'
            ELSE 'gap' END AS problem
FROM checked
WHERE result_laps IS DISTINCT FROM recorded_laps OR result_laps IS DISTINCT FROM max_lap
