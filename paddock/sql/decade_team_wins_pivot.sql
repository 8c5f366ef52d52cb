, w AS (
    SELECT r.constructorId AS constructor_id, CAST(floor(ra.year / 10) * 10 AS INTEGER) AS decade
    FROM results r JOIN one_races ra ON r.raceId = ra.raceId WHERE r.position = 1
),
p AS (
    SELECT constructor_id,
           count(*) FILTER (WHERE decade = 1950) AS d1950, count(*) FILTER (WHERE decade = 1960) AS d1960,
           count(*) FILTER (WHERE decade = 1970) AS d1970, count(*) FILTER (WHERE decade = 1980) AS d1980,
           count(*) FILTER (WHERE decade = 1990) AS d1990, count(*) FILTER (WHERE decade = 2000) AS d2000,
           count(*) FILTER (WHERE decade = 2010) AS d2010, count(*) FILTER (WHERE decade = 2020) AS d2020
    FROM w GROUP BY constructor_id
)
SELECT p.constructor_id, co.name AS team_name, d1950, d1960, d1970, d1980, d1990, d2000, d2010, d2020,
       d1950 + d1960 + d1970 + d1980 + d1990 + d2000 + d2010 + d2020 AS total
FROM p LEFT JOIN one_constructors co ON co.constructorId = p.constructor_id
