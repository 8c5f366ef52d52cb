SELECT ra.year AS race_year, r.constructorId AS constructor_id, r.driverId AS driver_id,
       CAST(3 - grouping(ra.year) - grouping(r.constructorId) - grouping(r.driverId) AS INTEGER) AS level,
       coalesce(sum(r.points), 0.0) AS points, count(*) AS results
FROM results r JOIN one_races ra ON r.raceId = ra.raceId
GROUP BY ROLLUP (ra.year, r.constructorId, r.driverId)
