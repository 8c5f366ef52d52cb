SELECT ra.year AS race_year, r.constructorId AS constructor_id, count(*) AS starts,
       count(*) FILTER (WHERE r.position IS NULL) AS not_classified,
       count(*) FILTER (WHERE r.position IS NULL) / count(*) AS retirement_rate
FROM results r JOIN one_races ra ON r.raceId = ra.raceId
GROUP BY ALL
