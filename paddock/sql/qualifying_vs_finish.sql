, q AS (SELECT raceId, driverId, any_value(position) AS q_pos FROM qualifying GROUP BY ALL HAVING count(*) = 1),
r AS (SELECT raceId, driverId, any_value(position) AS r_pos FROM results GROUP BY ALL HAVING count(*) = 1),
pairs AS (
    SELECT ra.year AS race_year, q.q_pos, r.r_pos
    FROM q JOIN r ON q.raceId = r.raceId AND q.driverId = r.driverId
    JOIN one_races ra ON ra.raceId = q.raceId
    WHERE q.q_pos IS NOT NULL AND r.r_pos IS NOT NULL
)
SELECT race_year, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(q_pos) > 0 AND var_pop(r_pos) > 0 THEN corr(q_pos, r_pos) END AS pearson,
       count(*) FILTER (WHERE q_pos = 1) AS poles,
       count(*) FILTER (WHERE q_pos = 1 AND r_pos = 1) AS poles_won
FROM pairs GROUP BY race_year
