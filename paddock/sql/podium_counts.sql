, p AS (
    SELECT driverId AS driver_id, count(DISTINCT raceId) AS podiums
    FROM results WHERE position BETWEEN 1 AND 3 GROUP BY driverId
),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY podiums DESC) AS INTEGER) AS podium_rank FROM p)
SELECT r.driver_id, d.name AS driver_name, r.podiums, r.podium_rank
FROM ranked r LEFT JOIN one_drivers d ON d.driverId = r.driver_id
WHERE r.podium_rank <= 20
