-- Brute force: every driver of the season at every race, totals carried forward.
, pr AS (
    SELECT ra.year AS race_year, r.raceId AS race_id, ra.date AS race_day, r.driverId AS driver_id,
           sum(coalesce(r.points, 0.0)) AS race_points, bool_or(r.position = 1) AS won
    FROM results r JOIN one_races ra ON r.raceId = ra.raceId
    GROUP BY ALL
),
idx AS (
    SELECT race_year, race_id,
           row_number() OVER (PARTITION BY race_year ORDER BY race_day NULLS FIRST, race_id) AS race_index
    FROM (SELECT DISTINCT race_year, race_id, race_day FROM pr)
),
prog AS (
    SELECT p.race_year, i.race_index, p.driver_id,
           sum(p.race_points) OVER w AS cum,
           sum(CASE WHEN p.won THEN 1 ELSE 0 END) OVER w AS wins
    FROM pr p JOIN idx i ON p.race_year = i.race_year AND p.race_id = i.race_id
    WINDOW w AS (PARTITION BY p.race_year, p.driver_id ORDER BY i.race_index ROWS UNBOUNDED PRECEDING)
),
grid AS (
    SELECT i.race_year, i.race_id, i.race_index, q.driver_id,
           arg_max(q.cum, q.race_index) AS cum, arg_max(q.wins, q.race_index) AS wins
    FROM idx i JOIN prog q ON q.race_year = i.race_year AND q.race_index <= i.race_index
    GROUP BY i.race_year, i.race_id, i.race_index, q.driver_id
)
SELECT race_year, race_id, CAST(race_index AS INTEGER) AS race_index, driver_id,
       cum AS cumulative_points, CAST(wins AS BIGINT) AS wins_so_far
FROM grid
QUALIFY cum = max(cum) OVER (PARTITION BY race_year, race_index)
