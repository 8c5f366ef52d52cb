SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS min_ms, min(lap) AS first_lap
FROM pit_stops GROUP BY ALL
