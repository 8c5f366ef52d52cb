, teams AS (
    SELECT raceId, driverId, min(constructorId) AS constructor_id
    FROM results GROUP BY raceId, driverId
    HAVING count(DISTINCT constructorId) = 1 AND count(*) FILTER (WHERE constructorId IS NULL) = 0
),
stops AS (
    SELECT ra.year AS race_year, t.constructor_id, p.milliseconds
    FROM pit_stops p
    JOIN teams t ON t.raceId = p.raceId AND t.driverId = p.driverId
    JOIN one_races ra ON ra.raceId = p.raceId
    WHERE p.milliseconds IS NOT NULL AND p.milliseconds < 60000
),
med AS (
    SELECT race_year, constructor_id, count(*) AS stops,
           CAST(quantile_disc(milliseconds, 0.5) AS INTEGER) AS median_ms
    FROM stops GROUP BY ALL HAVING count(*) >= 10
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY median_ms) AS INTEGER) AS crew_rank FROM med
