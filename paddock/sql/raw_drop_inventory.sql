SELECT 'circuits' AS dataset, file_date, count(*) AS rows, count(*) FILTER (WHERE circuitId IS NULL) AS null_key_rows,
       count(DISTINCT (circuitId, circuitRef, name, location, country, lat, lng, alt, url)) AS distinct_rows
FROM raw_circuits GROUP BY file_date
UNION ALL
SELECT 'races', file_date, count(*), count(*) FILTER (WHERE raceId IS NULL),
       count(DISTINCT (raceId, year, round, circuitId, name, date, time, url))
FROM raw_races GROUP BY file_date
UNION ALL
SELECT 'constructors', file_date, count(*), count(*) FILTER (WHERE constructorId IS NULL),
       count(DISTINCT (constructorId, constructorRef, name, nationality, url))
FROM raw_constructors GROUP BY file_date
UNION ALL
SELECT 'drivers', file_date, count(*), count(*) FILTER (WHERE driverId IS NULL),
       count(DISTINCT (driverId, driverRef, number, code, name, dob, nationality, url))
FROM raw_drivers GROUP BY file_date
UNION ALL
SELECT 'results', file_date, count(*), count(*) FILTER (WHERE resultId IS NULL),
       count(DISTINCT (resultId, raceId, driverId, constructorId, number, grid, position, positionText,
                       positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime,
                       fastestLapSpeed, statusId))
FROM raw_results GROUP BY file_date
UNION ALL
SELECT 'pit_stops', file_date, count(*), count(*) FILTER (WHERE raceId IS NULL),
       count(DISTINCT (raceId, driverId, stop, lap, time, duration, milliseconds))
FROM raw_pit_stops GROUP BY file_date
UNION ALL
SELECT 'lap_times', file_date, count(*), count(*) FILTER (WHERE raceId IS NULL),
       count(DISTINCT (raceId, driverId, lap, position, time, milliseconds))
FROM raw_lap_times GROUP BY file_date
UNION ALL
SELECT 'qualifying', file_date, count(*), count(*) FILTER (WHERE qualifyId IS NULL),
       count(DISTINCT (qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3))
FROM raw_qualifying GROUP BY file_date
