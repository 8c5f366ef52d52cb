-- Brute force over the full driver-by-race grid of each season.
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
),
prog AS (
    SELECT p.race_year, i.race_index, p.driver_id,
           sum(p.race_points) OVER (PARTITION BY p.race_year, p.driver_id ORDER BY i.race_index
                                    ROWS UNBOUNDED PRECEDING) AS cum
    FROM pr p JOIN idx i ON p.race_year = i.race_year AND p.race_id = i.race_id
),
grid AS (
    SELECT i.race_year, i.race_id, i.race_index, q.driver_id, arg_max(q.cum, q.race_index) AS cum
    FROM idx i JOIN prog q ON q.race_year = i.race_year AND q.race_index <= i.race_index
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY race_year, race_index ORDER BY cum DESC) AS pos,
           count(*) FILTER (WHERE TRUE) OVER (PARTITION BY race_year, race_index) AS n
    FROM grid
),
top2 AS (
    SELECT race_year, race_id, race_index,
           max(cum) FILTER (WHERE pos = 1) AS lead,
           coalesce(max(cum) FILTER (WHERE pos = 2), 0.0) AS second,
           any_value(driver_id) FILTER (WHERE pos = 1) AS leader,
           count(*) FILTER (WHERE cum = (SELECT max(g.cum) FROM grid g
                                           WHERE g.race_year = ranked.race_year
                                             AND g.race_index = ranked.race_index)) AS at_lead
    FROM ranked GROUP BY race_year, race_id, race_index
),
m AS (SELECT race_year, max(race_index) AS m FROM idx WHERE race_year IS NOT NULL GROUP BY race_year),
best AS (
    SELECT ra.year AS race_year, max(r.points) AS max_per_race
    FROM results r JOIN one_races ra ON r.raceId = ra.raceId GROUP BY ALL
),
clinch AS (
    SELECT t.race_year, min(t.race_index) AS clinch_index, arg_min(t.leader, t.race_index) AS champion_id,
           arg_min(t.race_id, t.race_index) AS clinch_race_id
    FROM top2 t JOIN m USING (race_year) JOIN best b USING (race_year)
    WHERE t.at_lead = 1 AND t.lead - t.second > (m.m - t.race_index) * b.max_per_race
    GROUP BY t.race_year
)
SELECT m.race_year, CAST(m.m AS INTEGER) AS races, CAST(c.clinch_index AS INTEGER) AS clinch_index,
       c.clinch_race_id, c.champion_id
FROM m LEFT JOIN clinch c USING (race_year)
