SELECT 'results' AS table_name, file_date, count(*) AS rows FROM results GROUP BY file_date
UNION ALL SELECT 'pit_stops', file_date, count(*) FROM pit_stops GROUP BY file_date
UNION ALL SELECT 'lap_times', file_date, count(*) FROM lap_times GROUP BY file_date
UNION ALL SELECT 'qualifying', file_date, count(*) FROM qualifying GROUP BY file_date
