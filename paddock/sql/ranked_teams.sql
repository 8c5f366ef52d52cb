SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM (
    SELECT team_name, count(*) AS total_races,
           CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
    FROM scored GROUP BY team_name HAVING count(*) >= 100
)
ORDER BY team_rank
