SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS team_points,
       avg(calculated_points) AS avg_team_points
FROM scored WHERE race_year BETWEEN 2001 AND 2010
GROUP BY team_name HAVING count(*) >= 100
ORDER BY avg_team_points DESC
