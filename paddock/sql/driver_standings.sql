SELECT race_year, driver_name, driver_nationality, total_points, wins, rank FROM driver_standings
