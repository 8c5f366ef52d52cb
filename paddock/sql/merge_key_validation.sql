, keyed AS (
    -- results: NULL keys on the raw rows, repeated keys after the per-drop dedup
    SELECT 'results' AS dataset, file_date,
           coalesce(CAST(resultId AS VARCHAR), '') || '|' || coalesce(CAST(raceId AS VARCHAR), '') AS key_text,
           true AS has_null, NULL AS row_value
    FROM raw_results WHERE resultId IS NULL OR raceId IS NULL
    UNION ALL
    SELECT 'results', file_date, CAST(resultId AS VARCHAR) || '|' || CAST(raceId AS VARCHAR), false,
           (resultId, raceId, driverId, constructorId, number, grid, position, positionText,
            positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime,
            fastestLapSpeed, statusId)::VARCHAR
    FROM (
        SELECT *, min(resultId) OVER (PARTITION BY file_date, raceId, driverId) AS _lowest
        FROM raw_results WHERE resultId IS NOT NULL AND raceId IS NOT NULL
    ) WHERE resultId = _lowest
    UNION ALL
    SELECT 'pit_stops', file_date,
           coalesce(CAST(raceId AS VARCHAR), '') || '|' || coalesce(CAST(driverId AS VARCHAR), '')
             || '|' || coalesce(stop, ''),
           raceId IS NULL OR driverId IS NULL OR stop IS NULL,
           (raceId, driverId, stop, lap, time, duration, milliseconds)::VARCHAR
    FROM raw_pit_stops
    UNION ALL
    SELECT 'lap_times', file_date,
           coalesce(CAST(raceId AS VARCHAR), '') || '|' || coalesce(CAST(driverId AS VARCHAR), '')
             || '|' || coalesce(CAST(lap AS VARCHAR), ''),
           raceId IS NULL OR driverId IS NULL OR lap IS NULL,
           (raceId, driverId, lap, position, time, milliseconds)::VARCHAR
    FROM raw_lap_times
    UNION ALL
    SELECT 'qualifying', file_date,
           coalesce(CAST(qualifyId AS VARCHAR), '') || '|' || coalesce(CAST(raceId AS VARCHAR), ''),
           qualifyId IS NULL OR raceId IS NULL,
           (qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3)::VARCHAR
    FROM raw_qualifying
)
SELECT dataset, file_date, key_text, 'null_key' AS problem, count(*) AS rows
FROM keyed WHERE has_null GROUP BY ALL
UNION ALL
SELECT dataset, file_date, key_text, 'duplicate_key', count(*)
FROM keyed WHERE NOT has_null
GROUP BY dataset, file_date, key_text
HAVING count(DISTINCT row_value) > 1
