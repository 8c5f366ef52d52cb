, race_last AS (SELECT raceId, max(file_date) AS last_drop FROM res_batches GROUP BY raceId)
SELECT r.resultId AS result_id, r.driverId AS driver_id, r.constructorId AS constructor_id, r.number, r.grid,
       r.position, r.positionText AS position_text, r.positionOrder AS position_order, r.points, r.laps, r.time,
       r.milliseconds, r.fastestLap AS fastest_lap, r.rank, r.fastestLapTime AS fastest_lap_time,
       r.fastestLapSpeed AS fastest_lap_speed, r.file_date, r.raceId AS race_id
FROM res_batches r JOIN race_last l ON r.raceId = l.raceId AND r.file_date = l.last_drop
