SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds,
       percent_rank() OVER (PARTITION BY raceId ORDER BY milliseconds) AS pct_rank,
       percent_rank() OVER (PARTITION BY raceId ORDER BY milliseconds) <= 0.1 AS fastest_decile
FROM lap_times WHERE milliseconds IS NOT NULL
