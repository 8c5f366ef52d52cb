, leaders AS (
    SELECT driver_name FROM (
        SELECT driver_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS r
        FROM scored GROUP BY driver_name HAVING count(*) >= 50
    ) WHERE r <= 10
)
SELECT race_year, driver_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM scored s
WHERE EXISTS (SELECT 1 FROM leaders l WHERE l.driver_name IS NOT DISTINCT FROM s.driver_name)
GROUP BY race_year, driver_name
ORDER BY race_year, avg_points DESC
