SELECT ra.year AS race_year, lower(regexp_replace(d.nationality, '^\s+|\s+$', '', 'g')) AS nationality,
       count(DISTINCT r.driverId) AS drivers, coalesce(sum(r.points), 0.0) AS points,
       count(*) FILTER (WHERE r.position = 1) AS wins
FROM results r JOIN one_races ra ON r.raceId = ra.raceId
LEFT JOIN (
    SELECT driverId, nationality FROM drivers
    QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY nationality NULLS FIRST) = 1
) d ON d.driverId = r.driverId
GROUP BY ALL
