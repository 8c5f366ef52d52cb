, ordered AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev FROM drops),
dims AS (
    SELECT 'circuits' AS dataset, file_date, circuitId AS id,
           (circuitRef, name, location, country, lat, lng, alt, url)::VARCHAR AS body FROM raw_circuits
    UNION ALL SELECT 'races', file_date, raceId, (year, round, circuitId, name, date, time, url)::VARCHAR FROM raw_races
    UNION ALL SELECT 'constructors', file_date, constructorId, (constructorRef, name, nationality, url)::VARCHAR FROM raw_constructors
    UNION ALL SELECT 'drivers', file_date, driverId, (driverRef, number, code, name, dob, nationality, url)::VARCHAR FROM raw_drivers
),
per_id AS (SELECT dataset, file_date, id, count(*) AS n, any_value(body) AS body FROM dims GROUP BY ALL),
cur AS (SELECT p.*, o.file_date AS d FROM per_id p JOIN ordered o ON p.file_date = o.file_date WHERE o.prev IS NOT NULL),
prv AS (SELECT p.*, o.file_date AS d FROM per_id p JOIN ordered o ON p.file_date = o.prev),
both_sides AS (
    SELECT coalesce(c.dataset, v.dataset) AS dataset, coalesce(c.d, v.d) AS file_date, coalesce(c.id, v.id) AS id,
           CASE WHEN c.n > 1 OR v.n > 1 THEN 'ambiguous'
                WHEN v.n IS NULL THEN 'added'
                WHEN c.n IS NULL THEN 'removed'
                WHEN c.body IS DISTINCT FROM v.body THEN 'changed' END AS change
    FROM cur c FULL OUTER JOIN prv v ON c.dataset = v.dataset AND c.d = v.d AND c.id = v.id
)
SELECT dataset, file_date, id, change FROM both_sides WHERE change IS NOT NULL
