, leaders AS (
    SELECT team_name FROM (
        SELECT team_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS r
        FROM scored GROUP BY team_name HAVING count(*) >= 100
    ) WHERE r <= 5
)
SELECT race_year, team_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM scored s
WHERE EXISTS (SELECT 1 FROM leaders l WHERE l.team_name IS NOT DISTINCT FROM s.team_name)
GROUP BY race_year, team_name
ORDER BY race_year, avg_points DESC
