, numbered AS (
    SELECT *, min(resultId) OVER (PARTITION BY file_date, raceId, driverId) AS _lowest,
           row_number() OVER (
               PARTITION BY resultId, raceId, driverId, constructorId, number, grid, position,
                            positionText, positionOrder, points, laps, time, milliseconds, fastestLap,
                            rank, fastestLapTime, fastestLapSpeed, statusId, file_date
               ORDER BY resultId) AS _copy
    FROM raw_results WHERE resultId IS NOT NULL AND raceId IS NOT NULL
)
SELECT resultId, raceId, driverId, positionOrder, points, file_date, 'null_key' AS reason
FROM raw_results WHERE resultId IS NULL OR raceId IS NULL
UNION ALL
SELECT resultId, raceId, driverId, positionOrder, points, file_date,
       CASE WHEN resultId = _lowest THEN 'repeat' ELSE 'dedup' END
FROM numbered WHERE resultId <> _lowest OR _copy > 1
