SELECT ra.year AS race_year, r.driverId AS driver_id, count(*) AS finishes,
       CAST(sum(r.grid - r.position) AS BIGINT) AS total_gain, avg(r.grid - r.position) AS avg_gain,
       CAST(max(r.grid - r.position) AS INTEGER) AS best_gain
FROM results r JOIN one_races ra ON r.raceId = ra.raceId
WHERE r.position IS NOT NULL AND r.grid >= 1
GROUP BY ALL
