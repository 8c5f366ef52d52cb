, pr AS (
    SELECT ra.year AS race_year, r.raceId AS race_id, ra.date AS race_day, r.driverId AS driver_id,
           sum(coalesce(r.points, 0.0)) AS race_points
    FROM results r JOIN one_races ra ON r.raceId = ra.raceId
    GROUP BY ALL
),
idx AS (
    SELECT race_year, race_id,
           row_number() OVER (PARTITION BY race_year ORDER BY race_day NULLS FIRST, race_id) AS race_index
    FROM (SELECT DISTINCT race_year, race_id, race_day FROM pr)
)
SELECT p.race_year, p.race_id, CAST(i.race_index AS INTEGER) AS race_index, p.driver_id, p.race_points,
       sum(p.race_points) OVER (PARTITION BY p.race_year, p.driver_id ORDER BY i.race_index
                                ROWS UNBOUNDED PRECEDING) AS cumulative_points
FROM pr p JOIN idx i ON p.race_year = i.race_year AND p.race_id = i.race_id
