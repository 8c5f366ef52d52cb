SELECT race_year, team, total_points, wins, rank FROM constructor_standings
