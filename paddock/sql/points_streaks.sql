-- Brute force: a run ends at each scoring race; its start is the first race after
-- the driver's latest non-scoring race before it.
, days AS (SELECT raceId, min(date) AS date FROM races GROUP BY ALL),
dr AS (
    SELECT r.driverId AS driver_id, r.raceId AS race_id, ra.date AS race_day,
           bool_or(coalesce(r.points > 0, false)) AS scored
    FROM results r LEFT JOIN days ra ON r.raceId = ra.raceId
    GROUP BY ALL
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_day NULLS FIRST, race_id) AS n
    FROM dr
),
runs AS (
    SELECT s.driver_id, s.n AS end_n, s.race_id AS end_race_id,
           coalesce((SELECT max(x.n) FROM ordered x
                     WHERE x.driver_id IS NOT DISTINCT FROM s.driver_id AND x.n < s.n AND NOT x.scored), 0) + 1 AS start_n
    FROM ordered s WHERE s.scored
),
full_runs AS (
    SELECT r.driver_id, r.end_n - r.start_n + 1 AS len, r.start_n, o.race_id AS start_race_id, r.end_race_id
    FROM runs r JOIN ordered o ON o.driver_id IS NOT DISTINCT FROM r.driver_id AND o.n = r.start_n
)
SELECT driver_id, CAST(max(len) AS INTEGER) AS longest,
       arg_min(start_race_id, (-len, start_n)) AS start_race_id,
       arg_min(end_race_id, (-len, start_n)) AS end_race_id
FROM full_runs GROUP BY driver_id
