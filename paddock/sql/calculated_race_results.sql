SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points
FROM scored_batches
WHERE file_date = (SELECT max(file_date) FROM drops)
